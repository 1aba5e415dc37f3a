"""Find credentials in texts and tell copied examples from live-looking ones.

Patterns give candidates with their places.  Hashes of the candidate values are then counted over
the whole corpus: a value that several owners hold is a widely copied example, one that stays with
a single owner and looks random is probably live.  Everything is a DataFrame operation; the values
themselves never leave the row that holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm.stored import stored
from mailsieve.sources.tables import read_table

#: Kind, pattern, group that holds the value, least length of the value.  Runs of one class are matched from their least length on.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
KINDS = [kind for kind, *_ in PATTERNS]
LIVE = "live"


def pattern_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches: an array of (start, kind number, end, value), in characters.

    Splitting by the pattern gives the stretches between the matches, whose lengths give the places.
    """
    order = KINDS.index(kind)
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.zip_with(F.slice(between, 1, F.size(matches)), F.arrays_zip(matches.alias("match"), values.alias("value")), lambda b, m: F.struct(
        F.char_length(b).alias("gap"), F.char_length(m["match"]).alias("length"), m["value"].alias("value")
    ))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, value: string>>")

    def place(state: Column, part: Column) -> Column:
        start = state["end"] + part["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), (start + part["length"]).alias("end"), part["value"].alias("value"))
        return F.struct((start + part["length"]).alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("spans")), place, lambda s: s["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.char_length(s["value"]) >= least)).otherwise(none)


def looks_random(value: Column) -> Column:
    """Letters and digits, at least 8 different characters and no word that examples use."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= 8
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & varied & ~F.lower(value).rlike("example|sample|changeme|dummy|xxxx|1234567")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "source", widespread: int = 2) -> DataFrame:
    """Candidates in each row of ``docs`` (doc_id, text and the columns named as owner and repository).

    ``candidates`` holds start, kind, end (exclusive, in characters), value_hash, the number of distinct ``owners``
    and ``repositories`` with that value, and ``live``: fewer than ``widespread`` of either and a random look.  The
    value ends where its match does.  A null text has no candidates; null is an owner like others.  Repeated rows
    are kept.  An empty input gives no row.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.array_sort(F.concat(*(pattern_spans(text, *pattern) for pattern in PATTERNS)))
    hashed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.char_length(s["value"]).alias("value_length"),
        F.sha2(s["value"], 256).alias("value_hash"), looks_random(s["value"]).alias("random"),
    ))
    held = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("\0"))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", held(owner).alias("owner"), held(repository).alias("repository"), hashed.alias("spans")
    )
    rows = stored(rows, "secret-candidates")
    candidates = rows.select("row", "owner", "repository", F.explode("spans").alias("span"))
    spread = candidates.groupBy(F.col("span.value_hash").alias("value_hash")).agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")
    )
    live = F.col("span.random") & (F.col("owners") < widespread) & (F.col("repositories") < widespread)
    judged = candidates.join(spread, F.col("span.value_hash") == F.col("value_hash")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("span.start", "span.kind", "span.end", "span.value_length", "value_hash", "owners", "repositories", live.alias("live")))).alias("candidates")
    )
    none = F.array().cast(judged.schema["candidates"].dataType)
    return rows.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("candidates", none).alias("candidates"))


def secret_spans(docs: DataFrame, **settings: object) -> DataFrame:
    """Counts and places of the candidates of ``find_secrets`` as text: kind:start:end by start, then kind.

    ``spans`` also holds the values that look live, as kind ``live``.
    """
    names = F.array(*map(F.lit, [*KINDS, LIVE]))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("candidates", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.transform("candidates", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    live = F.transform(F.filter("candidates", lambda s: s["live"]), lambda s: F.struct(
        (s["end"] - s["value_length"]).alias("start"), F.lit(len(KINDS)).alias("kind"), s["end"].alias("end")
    ))
    return find_secrets(docs, **settings).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.array_sort(F.concat(base, F.array_distinct(live)))).alias("spans"),
        F.size(F.filter("candidates", lambda s: s["owners"] > 1)).cast("long").alias("n_widespread"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all ``documents``, judged by how many sources hold the same value."""
    return secret_spans(read_table(spark, data_dir, "documents"))
