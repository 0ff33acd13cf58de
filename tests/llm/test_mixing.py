"""The mix meets its targets to the word and repeats itself."""

from lotledger.llm import mixing


def test_shards_hold_what_was_drawn_and_own_columns_stay(spark, scratch_dir):
    rows = [(i, f"s{i % 2}", " ".join(f"w{i}x{k}" for k in range(40)), "mine", 7, None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string, passages int, nth string")
    mixing.write_shards(docs, f"{scratch_dir}/mix", block_words=10, shards=5)
    written = spark.read.parquet(f"{scratch_dir}/mix")
    plan = mixing.plan_mix(mixing.with_sizes(docs), block_words=10, shards=5).collect()
    drawn = sorted((p.shard, r.doc_id, p.words) for r in plan for p in r.passages)
    assert sorted((r.shard, r.doc_id, len(r.text.split())) for r in written.collect()) == drawn and len({d[0] for d in drawn}) == 5
    assert {(r["size"], r.passages, r.nth) for r in written.collect()} == {("mine", 7, None)}
    assert mixing.mix_documents(docs.where("false")).count() == 0


def test_targets_limits_and_passages(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, " ".join(f"w{i}x{k}" for k in range(i * 7 % 90)), 0) for i in range(120)]
    rows += [(500, "s1", None, 0), (501, "s1", "", 0), (3, "s3", rows[3][2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars int")
    plan = mixing.plan_mix(mixing.with_sizes(docs), block_words=16).collect()
    assert len(plan) == len(rows) and all(r.taken <= 2 * r["size"] for r in plan)
    by = {}
    for r in plan:
        by.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert all(abs(target - taken) <= 1 for target, taken in by.values())
    assert abs(sum(t for t, _ in by.values()) - 1.5 * sum(r["size"] for r in plan)) < 1e-6
    mix = mixing.mix_documents(docs, block_words=16)
    assert mix.columns == docs.columns
    assert sum(len(r.text.split()) for r in mix.collect()) == sum(r.taken for r in plan)
