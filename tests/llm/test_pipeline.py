"""End-to-end corpus pipeline tests. All toxic text, low-quality text and PII is synthetic."""

import numpy as np
import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

import corpus_pipeline
from casewire.llm.byte_bpe import resolve_tokenizer_path
from casewire.llm.corpus import read_documents
from casewire.workspace.scratch import materialize
from tests.llm.corpora import LABELS_SCHEMA, generate_prose
from tests.support import make_arrow_table, rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def write_corpus_folder(folder, documents, labels):
    parquet.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), folder / "documents.parquet"
    )
    parquet.write_table(
        make_arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet"
    )
    return str(folder)


@pytest.mark.usefixtures("many_partitions")
def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {n: generate_prose(n, 60) for n in range(100)}
    texts |= {
        100: f"{generate_prose(100, 60)} You are an idiot.",
        101: " | ".join(generate_prose(101, 60).split()),
        102: None,
        103: texts[3].replace(" ", "  "),
        104: f"{generate_prose(104, 3000)} Write to ann@example.org today.",
    }
    labels = [(n, int(n != 101), int(n == 100)) for n in range(102)]
    data_dir = write_corpus_folder(tmp_path, [*texts.items(), (0, texts[0])], labels)

    docs = read_documents(spark, data_dir)
    remaining_ids = sorted([0, *texts])
    removed_by_stage = [[100], [101, 102], [0, 103], []]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs.schema == read_documents(spark, data_dir).schema
        assert rows(docs, "doc_id") == list(zip(remaining_ids))

    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokens_by_doc = {}
    for doc_id, _, ids in rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u2").tolist())
    decoded = {
        doc_id: reference.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == dict(rows(docs, "doc_id", "text"))
    assert "ann@example.org" not in decoded[104] and len(decoded[104]) == len(
        texts[104]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus_folder(tmp_path, [], []))) == []


def test_cli_writes_assembled_sequences(spark, tmp_path, monkeypatch):
    data_dir = write_corpus_folder(
        tmp_path, [(n, generate_prose(n, 20)) for n in range(3)], []
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, str(tmp_path / "out")]
    )
    corpus_pipeline.main()
    [sequence] = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(sequence.doc_ids) == [0, 1, 2] and len(sequence.ids) == 2 * sum(
        sequence.lengths
    )
