"""Text operators on columns with clashing names and on very long texts without blanks."""

import random
import resource
import string

import pytest

from marketpulse.llm import line_dedup, secrets, sharding, token_counts, toxicity
from marketpulse.llm.tables import free_name

CLASHING = ["col1", "a.b", "part_", "start_", "part", "group", "row", "none", "shard", "slot", "removed_lines", "document"]


def test_columns_with_clashing_names_survive(spark, tmp_path):
    passage = "\n".join(f"made up line {i}" for i in range(5))
    rows = [(i, f"{i}\n{passage}" if i < 2 else f"text {i}", *range(len(CLASHING))) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *CLASHING])
    kept = {name: value for value, name in enumerate(CLASHING)}
    for row in line_dedup.remove_repeated_lines(docs).collect():
        found = row.asDict()
        assert found.pop("removed_lines") == (5 if found["doc_id"] == 1 else 0)
        assert {name: found[name] for name in kept if name != "removed_lines"} == {n: v for n, v in kept.items() if n != "removed_lines"}
    numbered = [row.asDict() for row in sharding.number_slots(docs, "a.b", ["doc_id"]).collect()]
    assert sorted(row["slot"] for row in numbered) == list(range(6))
    assert all(row[name] == value for row in numbered for name, value in kept.items() if name != "slot")
    sharding.write_shards(docs.drop("slot"), str(tmp_path / "shards"), "doc_id", 3)
    again = spark.read.parquet(str(tmp_path / "shards"))
    assert free_name(docs, "shard") in again.columns and {row["shard"] for row in again.collect()} == {kept["shard"]}


def brute_force_tokens(word, pieces):
    """Pieces of the best split, by all splits; the earliest found of equal scores, longest last piece first."""
    word, unknown = "▁" + word, min(pieces.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[start][0] + pieces[word[start:end]], best[start][1] + 1) for start in range(end) if word[start:end] in pieces]
        if word[end - 1] not in pieces:
            options.append((best[end - 1][0] + unknown, best[end - 1][1] + len(word[end - 1].encode())))
        best.append(max(options, key=lambda option: option[0]))
    return best[-1][1]


def test_token_counts_equal_all_splits():
    rng = random.Random(2)
    pieces = {"".join(rng.choices("ab▁", k=rng.randrange(1, 6))): -rng.randrange(1, 60) / 4 for _ in range(40)} | {"a": -9.0}
    counter = token_counts.TokenCounter(list(pieces.items()))
    for _ in range(300):
        word = "".join(rng.choices("abü", k=rng.randrange(0, 25)))
        assert counter.count_word(word) == brute_force_tokens(word, pieces)


@pytest.mark.parametrize("letters", [4_000_000, 20_000_000])
def test_memory_stays_flat_without_blanks(letters):
    text = "".join(random.Random(1).choices(string.ascii_lowercase, k=1_000)) * (letters // 1_000)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    counter = token_counts.TokenCounter([(letter, -1.0) for letter in string.ascii_lowercase] + [("▁", -1.0)])
    assert counter.count(text) == letters + 1
    assert sum(map(len, toxicity.subwords(text))) == 1 + 3 * (letters + 2) - 9
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000  # KB


def test_paths_and_names_are_no_secrets():
    # The strings are made up for the test.
    names = ["com/Docs/Guide/2020/intro", "src/main/java/MyClass2Test/FooBar", "commit_Release_notes_for_Version_2"]
    assert [secrets.candidates(f"see {name} there") for name in names] == [[], [], []]
    rng = random.Random(4)
    drawn = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(500)]
    assert sum(len(secrets.candidates(f"x {value} y")) == 1 for value in drawn) > 480
