"""The injected documents, including their insults and email address, are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sitewarden.llm.tables import BYTE_BPE_FILE, resolve_tokenizer_path
from sitewarden.sources.workspace import materialize
from tests.llm.corpus import stored
from tests.support import collect_sorted_rows

PROSE = " ".join(f"word{i}" for i in range(3000))
INJECTED_DOCUMENTS = {
    -1: "You worthless idiot, you pathetic, stupid clown.",
    -2: PROSE + " and",
    -3: PROSE.upper(),
    -4: PROSE,
    -5: "Write to ann@example.org about the rain.",
}


def test_packed_tokens_reflect_every_stage(spark, larger_sample, out):
    documents_df = spark.read.parquet(f"{larger_sample}/documents.parquet")
    injected_df = spark.createDataFrame(
        list(INJECTED_DOCUMENTS.items()), "doc_id long, text string"
    )
    documents_df.unionByName(injected_df, True).write.parquet(
        f"{out}/documents.parquet"
    )
    spark.read.parquet(f"{larger_sample}/labels.parquet").write.parquet(
        f"{out}/labels.parquet"
    )

    ids_by_doc = {}
    for doc_id, _, piece in collect_sorted_rows(
        corpus_pipeline.run(spark, out), "doc_id", "start", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(piece, "<u4").tolist())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert {doc_id: texts[doc_id] for doc_id in texts if doc_id < 0} == {
        -4: PROSE,
        -5: "Write to [EMAIL] about the rain.",
    }
    labels = stored(larger_sample, "labels", "doc_id", "toxic")
    assert np.mean([doc_id in texts for doc_id, toxic in labels if not toxic]) > 0.88
    assert np.mean([doc_id in texts for doc_id, toxic in labels if toxic]) < 0.2


@pytest.mark.parametrize(("condition", "kept"), [("true", 8), ("false", 0)])
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, sample, odd_documents, condition, kept
):
    df = odd_documents.selectExpr("*", "bigint(NULL) AS n_chars").where(condition)
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, sample))
    assert df.where("start = 0").count() == kept
