"""Token files: round trips against the tokenizer itself."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tunescope.llm.token_files import Encoder, open_tokens, read_documents, sequence, write_token_files


def _json(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return _json("byte_bpe_50k.json")


ODD = st.text(st.sampled_from("aBé'stre.,!#1 \n\t\r 　✓ß"), max_size=40)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_in_spans_have_the_ids_of_whole_texts(name):
    encoder, plain = Encoder(_json(name)), Tokenizer.from_str(_json(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(st.none(), ODD, st.text(max_size=20)), max_size=5))
    def check(texts: list[str | None]) -> None:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]

    check()
    check_special = ["a <|endoftext|> b", "plain text"]
    ids, _ = encoder.encode(pa.array(check_special))
    assert ids.tolist() == [i for t in check_special for i in plain.encode(t, add_special_tokens=False).ids]


@pytest.mark.parametrize(("length", "file_tokens"), [(16, 500), (1024, 1 << 28)])
def test_documents_come_back_in_order(spark, docs, rows, tokenizer, scratch, length, file_tokens):
    more = docs.unionByName(docs.filter("doc_id = 3")).unionByName(docs.filter("doc_id = 4").selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
    files = write_token_files(more, f"{scratch}/tokens-{uuid.uuid4().hex}", tokenizer, length=length, batch=4, file_tokens=file_tokens)
    found = sorted(read_documents(files).collect(), key=lambda r: r.start)
    texts, plain = {r[0]: r[1] for r in rows}, Tokenizer.from_str(tokenizer)
    order = [None, *sorted([3, *texts])]
    assert [r.doc_id for r in found] == order
    start = 0
    for r in found:
        ids = [*plain.encode(texts[4 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_sequences_are_views_of_equal_length(spark, docs, tokenizer, scratch):
    files = write_token_files(docs.coalesce(1), f"{scratch}/tokens-{uuid.uuid4().hex}", tokenizer, length=32, batch=8).orderBy("number").collect()
    documents = {r.doc_id: np.frombuffer(r.ids, "<u4") for r in read_documents(spark.createDataFrame(files)).collect()}
    reader = open_tokens(files[0].path)
    ids, mask = sequence(reader.get_batch(1), 3)  # sequence 11
    assert len(ids) == len(mask) == 32 and mask.true_count == 32 and not ids.flags.owndata
    flat = np.concatenate([documents[k] for k in sorted(documents)])
    assert ids.tolist() == flat[11 * 32 : 12 * 32].tolist()


def test_no_documents_give_no_files(spark, none, tokenizer, scratch):
    files = write_token_files(none, f"{scratch}/tokens-{uuid.uuid4().hex}", tokenizer)
    assert read_documents(files).collect() == []
