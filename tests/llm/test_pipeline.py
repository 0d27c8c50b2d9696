import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.inputs import BYTE_BPE_FILE, DOCUMENTS, resolve_tokenizer_path
from tests.llm.corpus import documents, records, load_sample_documents


def test_pipeline_applies_all_stages_end_to_end(spark, sample_dir, tmp_path):
    digit_free_docs = (
        doc
        for doc in load_sample_documents(sample_dir).values()
        if not any(map(str.isdigit, doc["text"]))
    )
    texts = {
        doc["lang"]: doc["text"] for doc in digit_free_docs if len(doc["text"]) > 2000
    }
    # The email address is synthetic.
    rows = [
        (1, texts["en"], "en"),
        (2, texts["en"] + "\n", "en"),
        (3, texts["fr"], "fr"),
        (4, texts["fr"] + " de la", "fr"),
        (5, texts["de"] + " nobody@example.com", "de"),
        (6, "12345 !!!", "en"),
        (7, None, None),
    ]
    input_records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(input_records), DOCUMENTS.path(str(tmp_path)))

    ids_by_doc = {}
    for piece in records(corpus_pipeline.run(spark, str(tmp_path)).sort("start")):
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {
        2: texts["en"] + "\n",
        3: texts["fr"],
        5: texts["de"] + " [EMAIL]",
    }


def test_stages_preserve_schema_on_empty_input(spark, sample_dir):
    empty_df = documents(spark, [])
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, empty_df, sample_dir)
        assert result_df.dtypes == empty_df.dtypes and result_df.isEmpty()
    assert pack_stage(spark, empty_df, sample_dir).isEmpty()
