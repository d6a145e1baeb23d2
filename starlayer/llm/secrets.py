"""Secret scans with linking of multipart credentials.

Two tiers of patterns run over every text.  Strong kinds (``assign``,
``access``, ``hex``) are reported wherever they occur.  Weak kinds are shapes
that mean little alone: a bare 40-character key (``key``), an account name
(``account``) and a service address (``endpoint``).  An interval join over
the spans of a document reports a weak candidate only when complementary
parts lie within ``SCOPE`` characters of it: a key or an account needs an
access identifier or the other of the two, an endpoint needs an identifier
and a secret.

Everything is built from Spark's own functions.  Spark has no function that
returns match positions, so a text is split by the pattern and the lengths of
the pieces and of the matches between them are summed up.

A null or empty text has no spans.  Positions count characters (code points)
and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starlayer.llm.common import read_table, stored, unused_name

SCOPE = 300

# Kind: pattern, number of the group whose length counts (0: the whole match), its least length.
STRONG = {
    "assign": (r"""(?=[PpSsTtAa])((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "account": (r"""\b(?=[UuLlCcAa])((?i)username|user|login|client_id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3),
    "endpoint": (r"""\b(?:https|http|postgres|mysql|redis|amqp|s3)://[^\x09-\x0D\x20"'<>]+""", 0, 10),
}
PATTERNS = STRONG | WEAK
KIND_ORDER = {kind: rank for rank, kind in enumerate(PATTERNS)}
IDENTIFIERS, SECRETS = ("access", "account"), ("assign", "hex", "key")
MASK = "[secret]"


def _lengths(text: Column, kind: str) -> Column:
    """For each match: its rank, the characters before it since the last match, its own, and its value's."""
    pattern, group, _ = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    return F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("found"), values.alias("value")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
            F.length(x["found"]).alias("found"), F.length(x["value"]).alias("value"),
        ),
    )


def _row_key() -> Column:
    """Tells rows apart by id and text, so that null and repeated ids get the spans of their own text."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("null")), F.lit(":"), F.col("text")).cast("binary"))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, kind, start, end`` of every match of every pattern, weak candidates included.

    Rows given twice have equal keys and their spans are listed once.
    """
    hits = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row_key"), "text").select(
        "doc_id", "row_key",
        F.concat(*[F.when(F.regexp_like("text", F.lit(PATTERNS[k][0])), _lengths(F.col("text"), k)).otherwise(F.array()) for k in PATTERNS]).alias("hits"),
    )
    once = hits.where(F.size("hits") > 0).dropDuplicates(["row_key"])
    seen = once.select("doc_id", "row_key", F.inline("hits")).where(F.col("found").isNotNull())
    so_far = Window.partitionBy("row_key", "kind").orderBy("nth")
    least = F.create_map(*[F.lit(x) for kind, (_, _, n) in PATTERNS.items() for x in (kind, n)])
    return (
        seen.withColumn("end", F.sum(F.col("gap") + F.col("found")).over(so_far))
        .where(F.col("value") >= least[F.col("kind")])
        .select("doc_id", "row_key", "kind", (F.col("end") - F.col("found")).alias("start"), "end")
    )


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Strong spans, and weak ones with complementary parts within ``scope`` characters.

    The interval join meets on the document and on stretches of ``scope``
    characters.  A span is listed under every stretch that it covers and looks
    for partners there and in the stretches next to them, so one document's
    spans are never gathered in one place.  Distances are those between the
    end of one span and the start of the other.
    """
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    weak = spans.where(F.col("kind").isin(*WEAK)).select("*", F.explode(F.sequence(first - 1, last + 1)).alias("stretch"))
    parts = spans.where(F.col("kind").isin(*IDENTIFIERS, *SECRETS)).select(
        "row_key", F.explode(F.sequence(first, last)).alias("stretch"), F.col("kind").alias("part"), F.col("start").alias("part_start"), F.col("end").alias("part_end")
    )
    near = weak.join(parts, ["row_key", "stretch"]).where(
        (F.col("part_start") - F.col("end") <= scope) & (F.col("start") - F.col("part_end") <= scope) & (F.col("part") != F.col("kind"))
    )
    has = lambda kinds: F.max(F.col("part").isin(*kinds))
    linked = (
        near.groupBy("doc_id", "row_key", "kind", "start", "end")
        .agg(has(IDENTIFIERS).alias("identifier"), has(SECRETS).alias("secret"))
        .where(
            F.when(F.col("kind") == "key", F.col("identifier"))
            .when(F.col("kind") == "account", F.col("secret"))
            .otherwise(F.col("identifier") & F.col("secret"))
        )
        .select("doc_id", "row_key", "kind", "start", "end")
    )
    return spans.where(F.col("kind").isin(*STRONG)).unionByName(linked)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per reported span: ``doc_id, row_key, kind, start, end``.

    The matches are few beside the texts; they are stored once, so that the
    texts are scanned once although the linking reads the matches three times.
    """
    return link_parts(stored(pattern_spans(docs), "pattern-spans"))


def _listed(kinds: dict) -> Column:
    """``kind:start:end`` of the group's spans of these kinds, by start and then kind."""
    order = F.create_map(*[F.lit(x) for pair in KIND_ORDER.items() for x in pair])
    span = F.struct("start", order[F.col("kind")].alias("rank"), "end", "kind")
    spans = F.array_sort(F.collect_list(F.when(F.col("kind").isin(*kinds), span)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with every reported span replaced by ``mask`` and ``n_chars``, if present, counted anew.

    Overlapping spans are masked as one.  Rows without secrets stay as they are.
    """
    row, found, key, masked = (unused_name(docs, name) for name in ("row", "found", "key", "masked"))
    reach = F.max("end").over(Window.partitionBy("row_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    run = F.sum("opens").over(Window.partitionBy("row_key").orderBy("start", "end"))
    merged = (
        find_secrets(docs)
        .withColumn("opens", F.when(F.col("start") < reach, 0).otherwise(1))
        .withColumn("run", run)
        .groupBy("row_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(found))
        .withColumnRenamed("row_key", row)
    )
    text, spans = F.col("text"), F.col(found)
    piece = lambda s, i: F.concat(
        F.substring(text, F.when(i > 0, spans[F.greatest(i - 1, F.lit(0))]["end"]).otherwise(0).cast("int") + 1,
                    (s["start"] - F.when(i > 0, spans[F.greatest(i - 1, F.lit(0))]["end"]).otherwise(0)).cast("int")),
        F.lit(mask),
    )
    tail = F.substring(text, F.element_at(spans, -1)["end"].cast("int") + 1, F.length(text))
    clean = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(F.transform(spans, piece), ""), tail))
    joined = docs.withColumn(key, _row_key()).join(merged, F.col(key) == F.col(row), "left").withColumn(masked, clean)
    changed = {"text": F.col(masked), "n_chars": F.when(spans.isNull(), F.col("n_chars")).otherwise(F.length(masked))} if "n_chars" in docs.columns else {"text": F.col(masked)}
    return joined.select(*[changed[c].cast(t).alias(c) if c in changed else F.col(c) for c, t in docs.dtypes])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of strong spans, a digest of their list, and the list of all reported spans."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs).groupBy("row_key").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in STRONG],
        _listed(STRONG).alias("base"), _listed(PATTERNS).alias("spans"),
    )
    count = lambda kind: F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}")
    return docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key")).join(found, "row_key", "left").select(
        "doc_id", *[count(kind) for kind in STRONG],
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
