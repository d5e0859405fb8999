from tests.llm.corpus import ODD, documents, rows, words

from corpus_pipeline import COLUMNS, STAGES, one_of_each_group


def test_each_stage_on_odd_rows_and_empty_tables(spark, scratch):
    spark.createDataFrame([(1, " ".join(words(40, 777)))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [" ".join(words(80, s)) for s in range(30)]
    # The token is made up for this test.
    texts += [texts[3], texts[3] + " end", "start " + " ".join(words(40, 777)), "token=abcdef123456 " + texts[4][:200]]
    full = documents(spark, rows(texts) + ODD)
    for name, stage in STAGES:
        for docs in (full, documents(spark, [])):
            kept = stage(spark, docs, scratch)
            assert kept.columns[:len(COLUMNS)] == list(COLUMNS)
            found = kept.collect()
            assert bool(found) == (docs is full)
            ids = [r.doc_id for r in found]
            if docs is full and name == "near duplicates":
                assert 3 in ids and 30 not in ids and ids.count(903) == 1 and set(range(30)) <= set(ids)
            if docs is full and name == "benchmarks":
                assert len(found) == full.count() - 1 and 32 not in ids
            if docs is full and name == "secrets":
                assert len(found) == full.count()
                assert next(r.text for r in found if r.doc_id == 33).startswith("[SECRET] ")


def test_different_texts_without_an_id_or_with_the_same_id_are_all_kept(spark, scratch):
    texts = [" ".join(words(80, s)) for s in range(12)]
    ids = [None] * 5 + [7] * 5 + [8, 9]
    found = [(i, *r[1:]) for i, r in zip(ids, rows(texts))]
    copies = [found[0], found[5], (None, *found[10][1:]), (3, *found[11][1:])]
    kept = one_of_each_group(spark, documents(spark, found + copies), scratch).collect()
    want = [*zip(ids[:11], texts), (3, texts[11])]
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted((str(i), t) for i, t in want)
