"""Secret scan: credential-like strings, judged by how many owners and repositories have the same one.

A value that many owners or very many repositories hold is an example that was
copied from a manual or a licence; one that a single owner holds in a few places
looks like a live credential. Values travel as hashes only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.tables import checkpointed, read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "token"]
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Random-looking strings without any context: long, with digits and letters of both cases.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
MIXED = [re.compile(pattern) for pattern in ("[0-9]", "[a-z]", "[A-Z]")]
# In random strings most neighbours differ in kind; in paths and names made of words few do.
PAIR = re.compile("(?=[A-Za-z0-9]{2})")
CHANGE = re.compile("(?=[a-z][A-Z0-9]|[A-Z][a-z0-9]|[0-9][A-Za-z])")
LEAST_CHANGES = 0.4

FOUND = "array<struct<kind: int, start: int, end: int, value: binary>>"


def looks_random(value: str) -> bool:
    return all(sign.search(value) for sign in MIXED) and (
        len(CHANGE.findall(value)) >= LEAST_CHANGES * len(PAIR.findall(value)))


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Kind, start, end and value of each credential-like string, positions in code points."""
    found = [(0, *match.span(), match[2]) for match in ASSIGN.finditer(text) if len(match[2]) >= 12]
    found += [(1, *match.span(), match[0]) for match in ACCESS.finditer(text) if len(match[0]) >= 18]
    found += [(2, *match.span(), match[0]) for match in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at, reach = 0, 0  # reach: the furthest end of the spans that start before this one ends
    for match in TOKEN.finditer(text):
        while at < len(taken) and taken[at][0] < match.end():
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= match.start() and looks_random(match[0]):
            found.append((3, *match.span(), match[0]))
    return found


def scan(text: Column) -> Column:
    @F.pandas_udf(FOUND)
    def look(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            yield pd.Series([[{"kind": kind, "start": start, "end": end,
                               "value": hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=16).digest()}
                              for kind, start, end, value in candidates(text or "")] for text in texts], dtype=object)

    return look(text)


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", max_owners: int = 2, max_repositories: int = 20) -> DataFrame:
    """One row ``key, secrets`` for every document; ``secrets`` is in order of start and kind.

    Each secret has ``start, order, end, kind, repositories, owners, live``: how many
    repositories and owners hold the same value, and whether those are at most
    ``max_repositories`` and ``max_owners``. A repository without an owner counts as
    an owner of its own; null repositories aren't counted. A null text has no secrets.
    """
    rows = checkpointed(documents.select(
        F.col(key).alias("key"), F.xxhash64(repository).alias("repository"), F.col(repository).isNull().alias("unfiled"),
        F.col(owner).cast("string").alias("owner"), scan(F.col(text)).alias("found")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # the same at each read of the written rows
    found = rows.where(F.size("found") > 0).select("row", "repository", "unfiled", "owner", F.explode("found").alias("one"))
    # Distinct pairs first: a value in many documents is one row for each task from there on.
    unowned = F.when(F.col("owner").isNull() & ~F.col("unfiled"), F.col("repository"))
    owners = found.select("one.value", "owner", unowned.alias("unowned")).distinct().groupBy("value").agg(
        (F.count("owner") + F.count("unowned")).alias("owners"))
    repositories = found.where(~F.col("unfiled")).select("one.value", "repository").distinct().groupBy("value").agg(
        F.count("*").alias("repositories"))
    known = owners.join(repositories, "value", "left").fillna(0, ["repositories"]).withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    kinds = F.array(*map(F.lit, KINDS))
    judged = found.select("row", "one.*").join(known, "value")
    gathered = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", F.col("kind").alias("order"), "end", F.get(kinds, F.col("kind")).alias("kind"),
        "repositories", "owners", "live"))).alias("secrets"))
    return rows.select("row", "key").join(gathered, "row", "left").select(
        F.col("key").alias(key), F.coalesce("secrets", F.array().cast(gathered.schema["secrets"].dataType)).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, spans, and how many look live or copied."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(condition) -> Column:
        return F.size(F.filter("secrets", condition)).cast("long")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    def of_kind(kind: str) -> Column:
        return count(lambda one: one["kind"] == kind).alias(f"n_{kind}")

    base = F.filter("secrets", lambda one: one["order"] < 3)
    return found.select("doc_id", *map(of_kind, KINDS[:3]),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count(lambda one: one["live"]).alias("n_live"), count(lambda one: ~one["live"]).alias("n_copied"))
