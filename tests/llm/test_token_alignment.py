"""Token alignment against a plain version that takes one document at a time."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from tabclass.llm import token_alignment

FILES = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = os.path.join(FILES, "byte_bpe_50k.json"), os.path.join(FILES, "piece_bpe_32k.model")


def expected(texts):
    a_tokenizer = Tokenizer.from_file(A_FILE)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    symbols = token_alignment.byte_symbols()

    def spans(tokens):
        at, out = 0, []
        for i, token in tokens:
            out.append((i, at, at + len(token)))
            at += len(token)
        return out

    documents, counts = [], Counter()
    for text in texts:
        raw = f" {text}".encode() if text else b""
        a = [(i, bytes(symbols[c] for c in a_tokenizer.id_to_token(i)))
             for i in a_tokenizer.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[1:-1], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_tokenizer.encode(text or "") for p in [b_tokenizer.id_to_piece(i)]]
        if b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
            a = b = []
        a, b = spans(a), spans(b)
        links = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                  for low, high in zip([0, *ends], ends)]
        counts.update(set(links))
        documents.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in documents]


def test_against_one_document_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 300)
    rng = random.Random(5)
    words = ["the", "theatre", "Straße", "<s>", "<|endoftext|>", "don't", "中文字", "🙂", "12,345", "\n", "  ", "▁", "\x00", "ﬁ", " "]
    texts = [None, "", " ", "a", "the theatre", "the theatre"] + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    texts += texts[10:20] * 3 + ["the theatre " * 2000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    got = token_alignment.token_alignment(docs.repartition(3), A_FILE, B_FILE, f"{tmp_path}/blocks").collect()
    want = expected(texts)
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row)[1:] == want[row.doc_id], texts[row.doc_id]
    assert token_alignment.token_alignment(docs.limit(0), A_FILE, B_FILE, f"{tmp_path}/none").count() == 0
