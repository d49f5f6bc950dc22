"""All stages of the corpus pipeline, one after the other."""

import zlib

import numpy as np

import corpus_pipeline


def test_documents_become_sequences_of_token_ids(spark, small_archive):
    documents = {r.doc_id for r in spark.read.parquet(f"{small_archive}/documents.parquet").select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, small_archive).collect()
    assert {piece.doc_id for piece in pieces} < documents
    assert all(zlib.crc32(np.array(piece.ids, "<u4").tobytes()) == piece.ids_crc32 for piece in pieces)


def test_no_documents(spark, small_archive, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{small_archive}/{name}.parquet")
        (rows.where("false") if name == "documents" else rows).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
