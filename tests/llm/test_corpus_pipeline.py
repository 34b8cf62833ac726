import os
from collections import Counter

import corpus_pipeline
from gavel.llm.byte_bpe import decode_ids


def test_all_stages_on_generated_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    result = corpus_pipeline.run(spark, folder)
    assert "text" not in result.columns and "token_ids" in result.columns
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in decode_ids(result, ranks).select("doc_id", "decoded").collect()}
    assert decoded and decoded.items() <= texts.items()
    assert max(Counter(decoded.values()).values()) == 1  # no exact copies are left
    passages = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect() if r.text]
    assert not any(passage in text for passage in passages for text in decoded.values())
