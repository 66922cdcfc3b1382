"""Byte-pair encoding equals the tokenizers library and round-trips."""

from __future__ import annotations

import hashlib
import os

from tokenizers import Tokenizer

from riskfeat.llm.bpe import TOKENIZER_FILE, decode_documents, encode_documents, encoding_digests
from tests.llm.rows import ODD_TEXTS, documents, prose


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_text_equal_the_library(spark):
    texts = [*ODD_TEXTS, "it's <|endoftext|> 1234 <|endof", "  two  spaces ", "ab" * 999, "𞤀𞤁 x \x1c\x85y", prose(2, 300).upper()]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = documents(spark, [*rows, rows[5], (None, "no id", None)])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    digests = encoding_digests(docs).collect()
    assert len(digests) == len(rows) + 2
    for row in digests:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(",".join(map(str, ids)))
        assert row.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))
    encoded = encode_documents(docs.where("doc_id IS NOT NULL"))
    for row in encoded.collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
    assert {r.doc_id: r.text for r in decode_documents(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_no_documents(spark):
    assert encoding_digests(documents(spark, [])).count() == 0
