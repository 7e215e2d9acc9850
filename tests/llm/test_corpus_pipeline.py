"""All stages of the corpus pipeline against plain Python.  All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from basketlens.llm import tokens

# The names that the stages use for columns of their own.
CLASHES = ["repeats", "packed", "text_hash", "kept", "hits", "items", "score", "row_key", "predicted", "n_words", "removed", "carried_columns_"]
COLUMNS = ["doc_id", "text", "n_chars", *CLASHES]
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice("alpha beta gamma delta épsilon zeta".split()) + str(draw.randrange(90)) for _ in range(n))


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def one_of_each(rows: list[tuple]) -> list[tuple]:
    """Rows without near duplicates, first by id; the test has no chains of them."""
    left: list[tuple] = []
    for row in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        own = shingles(row[1])
        if own and any(100 * len(own & shingles(o[1])) >= 80 * len(own | shingles(o[1])) for o in left):
            continue
        if own or row[:2] not in [o[:2] for o in left]:
            left.append(row)
    return left


def without_repeats(rows: list[tuple]) -> list[tuple]:
    data = [(r[1] or "").encode() for r in rows]
    counts = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    out = []
    for row, x in zip(rows, data):
        gone = {j for i in range(len(x) - 199) if counts[x[i : i + 200]] > 1 for j in range(i, i + 200)}
        text = bytes(b for i, b in enumerate(x) if i not in gone).decode(errors="ignore")
        if text or not x:
            out.append((row[0], text, len(text), *row[3:]))
    return out


def uncontaminated(rows: list[tuple], item: str) -> list[tuple]:
    windows = {tuple(item.split()[i : i + 10]) for i in range(len(item.split()) - 9)}
    return [r for r in rows if not any(tuple(r[1].split()[i : i + 10]) in windows for i in range(len(r[1].split())))]


def write_tables(spark, folder: str, rows: list[tuple], labels: list[tuple], items: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@needs_tokenizer
def test_every_stage_takes_effect(spark, scratch):
    draw = random.Random(6)
    item, passage = prose(draw, 40), prose(draw, 45)
    good = [prose(draw, draw.randrange(30, 90)) for _ in range(60)]
    bad = [prose(draw, 50).upper().replace(" ", "!! $$ ") for _ in range(40)]
    near = good[0].rsplit(" ", 1)[0] + " changed"
    texts = [*good, near, good[1], prose(draw, 30) + passage, passage + prose(draw, 9), good[2] + " " + item + " end", None, "", None]
    rows = [(i, t) for i, t in enumerate(texts)] + [(500, good[3]), (500, good[3]), (None, prose(draw, 30))] + [(1000 + i, t) for i, t in enumerate(bad)]
    rows = [(i, t, len(t or ""), *[f"{c} of {i}" for c in CLASHES]) for i, t in rows]
    labels = [(i, 1) for i in range(50)] + [(1000 + i, 0) for i in range(30)]
    write_tables(spark, scratch, rows, labels, [(1, item), (2, None)])

    kept = [r for r in rows if r[0] is None or r[0] < 1000]
    want = [rows, kept, one_of_each(kept)]
    want.append(without_repeats(want[-1]))
    want.append(uncontaminated(want[-1], item))
    for (name, stage), before, after in zip(corpus_pipeline.STAGES, want, want[1:]):
        found = stage(spark, spark.createDataFrame(before, SCHEMA), scratch)
        assert found.columns == COLUMNS
        got = found.collect()
        if name == "quality":  # what it thinks of texts without a sign is its own affair
            got, after = ([r for r in x if r[1]] for x in (got, after))
        assert sorted(map(tuple, got), key=str) == sorted(after, key=str), name

    with open(tokens.tokenizer_file(), encoding="utf-8") as file:
        plain = tokens.Tokenizer.from_str(file.read())
    pieces = Counter()
    for r in corpus_pipeline.run(spark, scratch).collect():
        pieces[r.doc_id] += r.length
    lengths = {r[0]: len(plain.encode(r[1], add_special_tokens=False).ids) + 1 for r in want[-1]}
    assert {i: n for i, n in pieces.items() if n > 1} == {i: n for i, n in lengths.items() if n > 1}


@needs_tokenizer
def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
