"""DataFrame-to-DataFrame building blocks: batching, features, learners, evaluation, text normalisation."""
