import random

from salesgrid.llm.decontamination import contaminated

PASSAGE = "Which of these rivers crosses the most borders\non its way from the source to the sea?"


def matches(spark, texts, items, **options):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return sorted(map(tuple, contaminated(docs, benchmark, **options).collect()))


def test_exact_and_edited_passages(spark):
    before = "Élan " * 40
    edited = PASSAGE.replace("rivers", "river").replace("most", "moost")
    far = PASSAGE.replace("rivers", "lakes").replace("crosses", "touches").replace("source", "spring")
    texts = [before + PASSAGE + " end", PASSAGE.upper().replace("\n", "\t"), edited + before, far, "unrelated " * 50, PASSAGE[:-20]]
    size = len(PASSAGE)
    assert matches(spark, texts, [PASSAGE, "something else entirely, never quoted"]) == [
        (0, 0, 0, 40 * 6 + size), (1, 0, 0, size), (2, 0, 2, size),
    ]


def test_equals_aligning_everywhere(spark):
    rng = random.Random(1)
    letters = "abcd "
    item = "".join(rng.choice(letters) for _ in range(120))

    def edit(n):
        out = list(item)
        for _ in range(n):
            at = rng.randrange(len(out))
            out[at] = rng.choice(["", "x", out[at] + "y"])
        return "".join(rng.choice(letters) for _ in range(rng.randrange(300))) + "".join(out) + "zz"

    def distance(text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    texts = [edit(n % 14) for n in range(70)]
    expected = {i: d for i, t in enumerate(texts) if (d := distance(t)) <= 6}
    assert {m[0]: m[2] for m in matches(spark, texts, [item])} == expected
    assert 20 < len(expected) < 60


def test_odd_rows(spark):
    assert matches(spark, [], [PASSAGE]) == [] == matches(spark, [PASSAGE], [])
    assert matches(spark, [None, "", "short", PASSAGE], [None, "", "short", PASSAGE, PASSAGE]) == [
        (2, 2, 0, 5), (3, 3, 0, len(PASSAGE)), (3, 4, 0, len(PASSAGE)),
    ]
    assert matches(spark, ["A yes, or no?", "yesterday no", "B eyes", "他说是的。", "ye", "no"], ["Yes", "no", "是的", "yes", " "]) == [
        (0, 0, 0, 5), (0, 1, 0, 12), (0, 3, 0, 5), (1, 1, 0, 12), (3, 2, 0, 12), (5, 1, 0, 2),
    ]
    items = [f"{i} {PASSAGE}" for i in range(5)]
    assert matches(spark, [" ".join(items)], items, block=2, edits=0.0) == [(0, i, 0, (i + 1) * (len(PASSAGE) + 3) - 1) for i in range(5)]


def test_a_very_long_text(spark):
    assert [m[:3] for m in matches(spark, ["word " * 600_000 + PASSAGE + " word" * 1000], [PASSAGE])] == [(0, 0, 0)]
