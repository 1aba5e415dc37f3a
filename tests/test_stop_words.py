from pyspark.sql import functions as F

from mailsieve.operators.features import featurize
from mailsieve.plans import common, text


def test_inline_and_join_paths_agree(spark, sf001, monkeypatch):
    inline = {r.msg_id: r.tokens for r in text.remove_stop_words(spark, sf001).collect()}
    stop = set(common.stop_word_list(spark, sf001))
    assert not any(t in stop for tokens in inline.values() for t in tokens)
    monkeypatch.setattr(common, "MAX_INLINE_WORDS", 3)
    joined = {r.msg_id: r.tokens for r in text.remove_stop_words(spark, sf001).collect()}
    assert joined == inline

    mail = spark.read.parquet(f"{sf001}/mail_messages.parquet").select("msg_id", "subject")
    by_list = {r.msg_id: r.features for r in featurize(mail, "subject", stop_words=sorted(stop)).collect()}
    by_table = {
        r.msg_id: r.features for r in featurize(mail, "subject", stop_words=common.stop_word_table(spark, sf001)).collect()
    }
    assert by_list == by_table


def test_stop_list_case_and_spaces(spark, sf001):
    words = common.stop_word_list(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/stop_words.parquet").select(F.lower(F.trim("word")).alias("w")).distinct()
    assert set(words) == {r.w for r in raw.collect()}
    assert words == sorted(set(words))
