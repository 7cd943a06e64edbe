"""The pipeline on a small corpus in which each stage has something to do. Its credentials are made up."""

import time

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline

from .rows import SCHEMA, documents, prose
from .test_tokens import WORDS


def test_run(spark, tmp_path):
    item, copied = prose(20, 50), prose(80, 51)
    texts = [prose(80, 1), copied, copied, copied + " end", "too short", "", None, prose(40, 2) + " " + item + " " + prose(40, 3),
             prose(30, 4) + ' password="hunter2hunter2" ' + prose(30, 5), prose(90, 6)]
    rows = [(i, text, "en", None, len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ids = {}
    for r in packed:
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    assert set(ids) == {0, 1, 8, 9}
    tokenizer = Tokenizer.from_file(WORDS)
    for doc in (0, 1, 9):
        assert ids[doc] == tokenizer.encode(texts[doc], add_special_tokens=False).ids + [2]
    assert "hunter" not in tokenizer.decode(ids[8]) and "[secret]" in tokenizer.decode(ids[8]).replace(" ", "").replace("</w>", "")


def test_packing_keeps_few_words_in_memory(spark, tmp_path):
    """Words made up of numbers, all different, so that a worker could keep 2.25 million characters of them."""
    digits = str.maketrans("0123456789", "abcdefghij")
    texts = [" ".join(f"{i:08}".translate(digits) for i in range(at, at + 1000)) for at in range(0, 250_000, 1000)]
    assert corpus_pipeline.pack(spark, documents(spark, texts).coalesce(1), str(tmp_path)).agg({"length": "sum"}).first()[0] > 250_000

    def kept(batches):
        from shoplens.llm.wordwise import id_memo

        memo = id_memo(WORDS)
        time.sleep(0.1)  # so that every worker gets a part
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, memo)) + sum(map(len, memo.aside))])], ["chars"])

    most = max(r.chars for r in spark.range(0, 24, 1, 24).mapInArrow(kept, "chars long").collect())
    assert 1_000_000 < most < 2_100_000
