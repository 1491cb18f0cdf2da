"""What the corpus pipeline keeps of the test documents."""

import corpus_pipeline
from podium.llm import ngram_join
from podium.session import stage
from tests.conftest import data_dir


def test_filters_keep_clean_documents_once(spark):
    folder = data_dir("sf0.01")
    docs = every = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:3]:
        docs = stage(step(spark, docs, folder), "kept")
        assert docs.columns == every.columns, name
    kept = {r[0] for r in docs.select("doc_id").collect()}
    group = {r["doc_id"]: r["component_id"] for r in ngram_join.ngram_components(every).collect()}
    groups = {group[i] for i in kept}
    assert len(groups) == len(kept) == docs.count()
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    good = [group[i] in groups for i, (quality, toxic) in labels.items() if quality == 1 and toxic == 0]
    poor = [i in kept for i, (quality, _) in labels.items() if quality == 0]
    # So small a table has too few toxic labels to learn them from.
    assert sum(good) >= 0.97 * len(good) and sum(poor) <= 0.05 * len(poor), (sum(good), len(good), sum(poor), len(poor))


def test_result_has_the_pieces_of_every_kept_document(spark):
    folder = data_dir("sf0.001")
    got = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "lang", "source", "piece_ids", "n_pieces"} <= set(got.columns)
    assert got.filter("not restored or n_pieces = 0").count() == 0 < got.count()
