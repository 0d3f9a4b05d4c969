import numpy as np
import pytest
from pyspark.sql import functions as F

from salesgrid.llm.packing import LENGTHS, best_fit, encoding, pack, vocabulary_path


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_never_overfills_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    tokens = np.minimum(rng.lognormal(6, 1.2, 5000).astype(np.int64) + 1, 4096)
    out = best_fit(tokens, LENGTHS)
    out["tokens"] = tokens
    out = out.sort_values(["sequence", "offset"])
    ends = out["offset"] + out["tokens"]
    same = out["sequence"].to_numpy()[1:] == out["sequence"].to_numpy()[:-1]
    assert (out["offset"].to_numpy()[1:] == np.where(same, ends.to_numpy()[:-1], 0)).all()
    sequences = out.groupby("sequence").agg(used=("tokens", "sum"), length=("sequence_length", "first"))
    smallest = [min(n for n in LENGTHS if n >= used) for used in sequences["used"]]
    assert sequences["length"].tolist() == smallest
    assert tokens.sum() / sequences["length"].sum() > 0.98


def test_a_new_sequence_takes_the_cheapest_length():
    assert best_fit(np.array([10]), (16, 64))["sequence_length"].tolist() == [16]
    dear = best_fit(np.full(64, 16), (16, 64), cost=lambda n: n * n)
    assert set(dear["sequence_length"]) == {16}
    cheap = best_fit(np.full(64, 16), (16, 64), cost=lambda n: n + 100)
    assert set(cheap["sequence_length"]) == {64}


def test_every_token_has_one_place(spark):
    long = "one two three " * 9000
    rows = [(i, f"text number {i} " * (i % 90 + 1), 7) for i in range(400)] + [(900, long, 0), (901, None, 0), (902, "", 0), (None, "é", 0), (5, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long")
    out = pack(docs, vocabulary_path(), block=150).toPandas()
    encode = encoding(vocabulary_path()).encode_ordinary
    assert out["tokens"].sum() == sum(len(encode(t)) + 1 for _, t, _ in rows if t)
    pieces = out[out["doc_id"] == 900].sort_values("piece")
    assert pieces["first_token"].tolist() == list(range(0, len(encode(long)) + 1, 4096)) and len(pieces) > 5
    assert (out["offset"] + out["tokens"] <= out["sequence_length"]).all()
    used = out.groupby("sequence")["tokens"].sum()
    assert (used <= out.groupby("sequence")["sequence_length"].first()).all()
    assert not set(out["doc_id"].dropna()) & {901, 902}
    assert (out["token_ids"].map(len) == out["tokens"]).all()


def test_sequences_read_back_as_their_documents(spark):
    texts = {i: f"Text {i}: " + "née à l'été 夏 " * (i * i) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    words = encoding(vocabulary_path())
    found = {}
    for _, pieces in pack(docs, vocabulary_path(), lengths=(128, 512), block=40).toPandas().groupby("sequence"):
        pieces = pieces.sort_values("offset")
        sequence = np.concatenate(pieces["token_ids"].tolist())
        assert len(sequence) <= pieces["sequence_length"].iloc[0]
        for piece in pieces.itertuples():
            found[piece.doc_id, piece.piece] = sequence[piece.offset: piece.offset + piece.tokens].tolist()
    for i, text in texts.items():
        tokens = [t for key in sorted(k for k in found if k[0] == i) for t in found[key]]
        assert tokens[-1] == words.n_vocab and words.decode(tokens[:-1]) == text


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty, vocabulary_path()).agg(F.count("*")).first()[0] == 0
