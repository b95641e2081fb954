"""The corpus pipeline over small made-up documents: what each stage drops, and columns of any name."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_all_columns(spark, tmp_path):
    rng = random.Random(2)
    plain = [a + b for a in ("ba", "ke", "mi", "so", "tu", "la") for b in ("lan", "ret", "vor", "nis", "dam", "pel")]
    text = lambda extra=(): " ".join(rng.choices(plain + [*extra] * 8, k=80))
    rude = ["zorkhead", "blugface", "grimpel"]  # made-up insults
    docs = [(i, text(rude if i % 5 == 0 else ())) for i in range(200)]
    item = text()
    docs += [(200, docs[1][1]), (201, text() + " " + " ".join(item.split()[5:20]) + " " + text()), (202, None), (203, ""), (204, "too short"), (None, text())]
    foreign = ["_key", "_decoded", "_row", "_copies", "in_1", "count"]
    table = spark.createDataFrame([(*d, *foreign) for d in docs], "doc_id long, text string, " + ", ".join(f"{c} string" for c in foreign))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150)] + [(204, 0, 0)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", item), ("none", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept == {i for i in range(200) if i % 5} | {None} and len(rows) == len(kept)
    assert all(r["exact"] and r["n_tokens"] * 4 == len(r["token_ids"]) and [r[c] for c in foreign] == foreign for r in rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table.limit(0), str(tmp_path))
        assert out.columns == table.columns and out.count() == 0
