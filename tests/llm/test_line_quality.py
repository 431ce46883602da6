"""Line rules against a plain Python version, on texts made up for the test."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from orbitkit.llm.line_quality import judge_documents

PROSE = "\n".join(" ".join(f"{w}{i}" for w in "mill river stood nobody saw turn since winter".split()) + "." for i in range(9))
MENU = "Home | News | Sport | Weather | Contact"
TEXTS = {
    "null": None,
    "empty": "",
    "blank": " \n\t\r\n ",
    "one word": "word",
    "prose": PROSE,
    "menu": PROSE + "\n" + MENU,
    "only menus": "\n".join(" | ".join(f"Page{i}x{k}" for k in range(6)) for i in range(30)),
    "boilerplate": "All rights reserved.\n" + PROSE,
    "repeated": "again and again " * 60,
    "some repeats": PROSE + "\n" + "one two three four\none two three five\n" * 2,
    "symbols": "\n".join(f"w{i}$$$ x{i}### y{i}%%%" for i in range(40)),
    "odd spaces": "a\x0bb\x0cc\x1cd e  f\r\ng " * 20,
    "long": " ".join(f"w{i % 4001}" for i in range(9000)),
    "wide": "Größe 😀 naïve " * 3,
}


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    repeated = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS.values())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, report string")
    return dict(zip(TEXTS, judge_documents(docs).orderBy("document.doc_id").collect(), strict=True))


@pytest.mark.parametrize("name", TEXTS)
def test_counts_match_plain_python(judged, name):
    report = judged[name].report
    assert (report.n_words, report.word_chars, report.n_symbols, report.n_dup_lines, report.n_repeat_words) == brute(TEXTS[name])


def test_verdicts(judged):
    assert {k for k, r in judged.items() if r.kept} == {"prose", "menu", "boilerplate", "some repeats"}
    assert judged["only menus"].report.clean_text == ""
    assert judged["repeated"].base_failed and not judged["only menus"].base_failed


def test_failing_lines_are_removed(judged):
    assert judged["menu"].report.clean_text == PROSE
    assert judged["boilerplate"].report.clean_text == PROSE
    assert judged["prose"].report.clean_text == PROSE


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_documents(docs).where(F.col("kept")).count() == 0
