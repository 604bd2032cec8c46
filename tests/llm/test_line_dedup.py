"""Line dedup against a scan over all windows in order."""

import random

from cohortlens.llm.line_dedup import remove_repeated_lines

from .tables import documents


def brute_force(texts, size=3):
    seen, out = set(), {}
    for i in sorted(texts):
        if texts[i] is None:
            out[i] = None
            continue
        lines, covered = texts[i].split("\n"), set()
        for at in range(len(lines) - size + 1):
            window = tuple(lines[at : at + size])
            if window in seen:
                covered |= set(range(at, at + size))
            seen.add(window)
        out[i] = "\n".join(x for at, x in enumerate(lines) if at not in covered)
    return out


def test_later_windows_go_and_the_first_stays(spark):
    draw = random.Random(3)
    texts = {i: "\n".join(draw.choice(["a", "b", "c", "", "d e"]) for _ in range(draw.randint(1, 12))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "\n\n\n\n", 63: "only\ntwo"}
    rows = remove_repeated_lines(documents(spark, texts).repartition(5)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == brute_force(texts)
    for r in rows:
        before = texts[r["doc_id"]]
        assert r["n_lines"] == (0 if before is None else len(before.split("\n")))
        left = 0 if not r["text"] and r["n_removed"] == r["n_lines"] else len((r["text"] or "").split("\n"))
        assert r["n_lines"] - r["n_removed"] == left


def test_other_columns_stay(spark):
    table = documents(spark, {1: "a\nb\nc", 2: "a\nb\nc\nd"})
    rows = remove_repeated_lines(table).orderBy("doc_id").collect()
    assert rows[1].asDict() == {
        "doc_id": 2, "text": "d", "lang": "en", "source": "src2", "n_chars": 7, "n_lines": 4, "n_removed": 3
    }


def test_many_repeated_lines_take_seconds(spark):
    lines = [f"line {i}" for i in range(100_000)]
    text, other = "\n".join(lines), "\n".join(["first", *lines[10:-10], "last"])
    rows = {r["doc_id"]: r for r in remove_repeated_lines(documents(spark, {1: text, 2: text, 3: other})).collect()}
    assert rows[1]["text"] == text
    assert (rows[2]["text"], rows[2]["n_removed"]) == ("", 100_000)
    assert (rows[3]["text"], rows[3]["n_removed"]) == ("first\nlast", 99_980)
