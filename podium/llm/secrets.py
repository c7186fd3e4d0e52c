"""Finds credentials in texts and tells copied examples from live ones by who else has them.

An example key from a manual turns up with many owners; a real one stays with
its own. Every candidate value is hashed, and the distinct repositories and
owners of each hash are counted over the whole corpus. Only built-in functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.spans import Finder, listed, with_matches
from podium.llm.storage import stored, table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The order of kinds among spans with one start. The last kind is only reported when it looks live.
KINDS = ("assign", "access", "hex", "key")
FINDERS = [
    Finder("assign", ASSIGNED),
    Finder("access", r"AKIA[A-Z0-9]{16,}+", contains="AKIA"),
    Finder("hex", r"[0-9a-f]{24,}+"),
    # Openings of common services' keys, and of signed web tokens.
    Finder("key", r"(?<![A-Za-z0-9_-])(?:gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abp]-|AIza|eyJ)[A-Za-z0-9_.-]{16,}+"),
]
MIN_VALUE = 6
# From this many owners on, a value counts as a copied example.
SHARED_OWNERS = 3


def _value(kind: str, match: Column) -> Column:
    return F.regexp_extract(match, ASSIGNED, 2) if kind == "assign" else match


def find_secrets(docs: DataFrame, repository: str = "source") -> DataFrame:
    """A row for each document with its counts and spans of credentials.

    ``n_assign``, ``n_access`` and ``n_hex`` count values assigned to a
    password-like name, access key ids and long hexadecimal strings;
    ``base_spans`` lists these as ``kind:start:end`` in code points, by start.
    ``spans`` also has service keys (kind ``key``) that look live: they mix
    letters and digits, don't overlap a base span, and fewer than
    SHARED_OWNERS owners have them. ``n_live`` and ``n_shared`` count the
    candidates whose value has fewer, or as many, owners.

    ``repository`` names the column that says where a document comes from; its
    part before a slash is the owner. A null repository is an owner of its
    own. A null text counts as empty. Rows that repeat or have null ids are
    judged each on their own; other columns are ignored; an empty table gives
    no rows. Only hashes of the values are stored.
    """
    source = F.coalesce(F.col(repository).cast("string"), F.lit(""))
    found = with_matches(docs.select("doc_id", "text", source.alias("repository")), "text", FINDERS)

    def candidates(rank: int, kind: str) -> Column:
        kept = F.filter(kind, lambda s: F.char_length(_value(kind, s["value"])) >= MIN_VALUE)
        return F.transform(kept, lambda s: F.struct(
            s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"), F.xxhash64(_value(kind, s["value"])).alias("hash"),
            s["value"].rlike("[0-9]").alias("digit"),
        ))

    found = found.withColumn("base", F.array_sort(F.concat(*[candidates(i, k) for i, k in enumerate(KINDS[:-1])])))
    apart = lambda s: s["digit"] & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = stored(found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "base", F.filter(candidates(3, "key"), apart).alias("keys")
    ), "secrets")

    each = found.select("row", "repository", F.explode(F.concat("base", "keys")).alias("span"))
    owners = each.select(F.col("span.hash").alias("hash"), "repository", F.substring_index("repository", "/", 1).alias("owner")).distinct()
    spread = owners.groupBy("hash").agg(F.count("*").alias("repositories"), F.count_distinct("owner").alias("owners"))
    shared = spread.where(F.col("owners") >= SHARED_OWNERS).select("hash", F.lit(True).alias("shared"))
    live = F.col("shared").isNull()
    judged = each.withColumn("hash", F.col("span.hash")).join(shared, "hash", "left").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(live | (F.col("span.kind") != "key"), F.col("span")))).alias("spans"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_shared"),
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.join(judged, "row", "left").select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:-1]], listed(F.col("base")).alias("base_spans"),
        F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_live", "n_shared")],
    )


def run_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document, with a checksum of the base spans."""
    return find_secrets(table(spark, root, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live", "n_shared"
    )
