import random

from salesgrid.llm.line_duplicates import drop_repeated_lines


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, text_hash string, _id int, row int")
    out = drop_repeated_lines(docs, **options)
    assert out.columns == [*docs.columns, "lines_removed"]
    return out.collect()


def one_by_one(rows):
    """The lines that stay when the rows are read in order, window by window."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        windows = [tuple(lines[a: a + 3]) for a in range(len(lines) - 2)]
        gone = set()
        for at, window in enumerate(windows):
            if window in seen:
                gone |= {at, at + 1, at + 2}
            seen.add(window)
        out[i] = [line for at, line in enumerate(lines) if at not in gone]
    return out


def test_equals_reading_one_by_one(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(f"line {rng.randrange(12)} é" for _ in range(rng.randrange(1, 12)))) for i in range(300)]
    expected = one_by_one(rows)
    for r in cleaned(spark, rows):
        assert [x for x in r.text.split("\n") if x] == expected[r.doc_id]
        assert r.lines_removed == dict(rows)[r.doc_id].count("\n") + 1 - len(expected[r.doc_id])


def test_odd_rows(spark):
    passage = "a\n\nb\r\nc\nd"
    rows = [(1, passage), (2, f"own\n{passage}\nend"), (3, None), (4, ""), (5, "a\nb"), (6, "a\nb"), (7, passage), (7, passage), (None, "z")]
    out = sorted(((r.doc_id or 0, r.text, r.lines_removed) for r in cleaned(spark, rows)), key=lambda r: r[0])
    assert out == [(0, "z", 0), (1, passage, 0), (2, "own\nend", 4), (3, None, 0), (4, "", 0), (5, "a\nb", 0), (6, "a\nb", 0), (7, "", 4), (7, "", 4)]
    assert cleaned(spark, []) == []


def test_a_very_long_text(spark):
    text = "\n".join(str(i) for i in range(200_000))
    out = {r.doc_id: r for r in cleaned(spark, [(1, text), (2, text + "\nmore")])}
    assert out[1].text == text and out[2].text == "more"


def test_a_passage_on_one_line(spark):
    passage = " ".join(" ".join(f"w{i}x{j}" for j in range(12)) + "." for i in range(5))
    texts = [passage, f"Own start here. {passage}\nOwn end.", f"Another one! {passage} And its end."]
    out = {r.doc_id: (r.text, r.lines_removed) for r in cleaned(spark, list(enumerate(texts)))}
    assert out == {0: (passage, 0), 1: ("Own start here.\nOwn end.", 5), 2: ("Another one! And its end.", 5)}


def test_sentence_ends(spark):
    quoted = '"Is the first one asked aloud?" The second has 3.14 and a.b.c in it. “A third is quoted!” '
    unspaced = "这是第一个完整的句子。这是第二个完整的句子！这是第三个完整的句子？"
    initials = "J. R. R. "
    texts = [quoted + "Alpha", quoted + "Beta", unspaced + "甲", unspaced + "乙", initials + "Gamma", initials + "Delta", "1.2.3.4.5", "1.2.3.4.5"]
    out = {r.doc_id: r.text for r in cleaned(spark, list(enumerate(texts)))}
    assert [out[i] for i in range(8)] == [texts[0], "Beta", texts[2], "乙", *texts[4:]]


def test_short_passages_go_if_wanted(spark):
    rows = [(1, "J. R. R. Alpha"), (2, "J. R. R. Beta")]
    assert [r.text for r in sorted(cleaned(spark, rows))] == ["J. R. R. Alpha", "J. R. R. Beta"]
    assert [r.text for r in sorted(cleaned(spark, rows, least=0))] == ["J. R. R. Alpha", "Beta"]
