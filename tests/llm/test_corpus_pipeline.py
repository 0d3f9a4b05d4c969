import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    passage = "a question that the benchmark asks of every model, word for word"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(6)]
    shared = "one line\nanother line\na third line\n"
    docs = documents(spark, [own[0], own[0] + " end", own[1], f"{own[2]} {passage}", shared + own[3], shared + own[4], shared, None, ""])

    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert cut.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    assert texts[4][0] == shared + own[3] and texts[5] == (own[4], len(own[4])) and 6 not in texts and len(texts) == 8

    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert {r.doc_id for r in single.collect()} == {0, 2, 3, 4, 5, 6, 7, 8}

    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 4, 5, 6, 7, 8}


def test_documents_without_letters_go(spark, tmp_path):
    docs = documents(spark, ["plain words of one language"] * 30 + ["123", None, ""])
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == 30


def test_each_text_goes_through_python_once(spark, tmp_path, capsys):
    docs = documents(spark, ["plain words of one language"] * 30)
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages):
        stage(spark, docs, str(tmp_path)).explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_repeated_rows_clashing_names_and_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, "a passage of the benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, "one text that came twice, word for word"), (1, "one text that came twice, word for word"), (1, "a different text under the same id"), (None, None)]
    more = "number long, row string, score double, rejected boolean, told int, told_lang int"
    docs = spark.createDataFrame([(i, t, "en", "web", 1, 7, "r", 0.5, True, 3, 4) for i, t in texts], f"{COLUMNS}, {more}")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted((r.text or "") for r in single.collect()) == ["", texts[2][1], texts[0][1]]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert {(r.number, r.row, r.score, r.rejected, r.told) for r in kept.collect()} == {(7, "r", 0.5, True, 3)}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_runs_from_documents_to_sequences(spark, smallest):
    packed = corpus_pipeline.run(spark, smallest).toPandas()
    documents = spark.read.parquet(f"{smallest}/documents.parquet").count()
    assert documents / 2 < packed["doc_id"].nunique() < documents
    assert packed["tokens"].sum() / packed.drop_duplicates("sequence")["sequence_length"].sum() > 0.9
