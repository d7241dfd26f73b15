import os
import random

import numpy as np
from tokenizers import Tokenizer

from authlens.llm.packing import default_tokenizer, pack, text_encoder, vocabulary_ranks


def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_tokenizer():
    pick, parts = random.Random(3), ["a", "b ", "\n", "  ", "\t", "\xa0", "'s", "é", "1", ".", "<|endoftext|>", " ", "the", "漢", "\U0001f600", "\r\n"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(12))) for _ in range(5000)]
    expected = [x.ids + [0] for x in reference().encode_batch(texts, add_special_tokens=False)]
    found = text_encoder(vocabulary_ranks(default_tokenizer()), 0)(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected


def test_sequences_hold_every_id_once(spark, odd_documents):
    docs = odd_documents.select("doc_id", "text").repartition(5).cache()
    tokenizer = reference()
    expected = sorted((r.doc_id or -1, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    sequences = sorted(pack(docs, default_tokenizer(), length=64).collect())
    assert [s.sequence_id for s in sequences] == list(range(len(sequences)))
    assert all(s.tokens == 64 for s in sequences[:-1]) and sum(s.tokens for s in sequences) == sum(len(x) for _, x in expected)
    assert all(s.padded == (s.tokens if s.tokens.bit_count() == 1 else 64) for s in sequences)
    joined = []
    for s in sequences:
        ids, at = np.frombuffer(s.ids, "<u4").tolist(), 0
        for piece in s.pieces:
            assert piece.offset == at
            at += piece.length
            if piece.start == 0:
                joined.append((piece.doc_id or -1, []))
            joined[-1][1].extend(ids[piece.offset : at])
            assert len(joined[-1][1]) == piece.start + piece.length <= piece.doc_tokens
        assert at == s.tokens
    assert sorted(joined) == expected
    assert pack(docs.limit(0), default_tokenizer()).count() == 0
