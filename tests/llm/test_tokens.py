"""Chunk-wise encoding and token alignment against the tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlake.llm.chunk_codes import ChunkEncoder, chunks, decode_documents, encode_documents
from hazardlake.llm.queries import aligned_tokens, reencoded_documents, tokenizer_path
from hazardlake.llm.token_groups import align_documents, group_ends, weigh_links
from hazardlake.llm.token_ids import TokenIds, vocabulary_bytes
from hazardlake.session import work_dir

PARTS = ["a", "Bc", " ", "  ", "\n", "\t", "\x1c", "\0", "\xa0", "　", "'s", "é", "!", "12", "漢", "▁", "=", "word", " the", " other"]
ROW = "doc_id long, text string, ids string, links int, row int"


def _texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(300)]
    passages = [" ".join(draw.choices(words, k=400)) for _ in range(4)]
    texts = [None, "", " ", "   ", "x", " x ", "a  <|endoftext|> b", "<|endoftext|>", "<s> a </s>", "=" * 9001, "=-" * 4000 + "  ", "x" * 5000, " " * 4000 + "a"]
    texts += ["".join(draw.choices(PARTS, k=draw.randint(0, 900))) for _ in range(40)]
    texts += [" ".join(draw.choices(words, k=draw.randint(0, 90))) + draw.choice(["", " ", "x"]) + draw.choice(passages) for _ in range(40)]
    return [*texts, texts[-1], " ".join(draw.choices(words, k=40_000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = work_dir(spark, "tokens-test")
    rows = [(k, text, "x", 1, None) for k, text in texts.items()]
    spark.createDataFrame([*rows, (None, "no id", None, None, None)], ROW).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_documents_that_share_a_passage_share_its_chunks(texts):
    passage = texts[len(texts) - 1]
    alone, within = set(chunks(passage.encode())), set(chunks(("more é " + passage[1000:]).encode()))
    assert len(alone & within) > 0.9 * len(within) and b"".join(chunks(passage.encode())) == passage.encode()


def test_a_join_that_disagrees_gives_the_whole_text():
    """With a tokenizer that reads the words at joins in another way, no chunk's ids are used."""
    class Odd(TokenIds):
        def encode_whole(self, texts):
            return [np.append(ids, np.uint32(7)) for ids in super().encode_whole(texts)]
    text = "some words and more " * 500
    assert ChunkEncoder(Odd(tokenizer_path())).encode([text])[0].tolist() == Odd(tokenizer_path()).encode_whole([text])[0].tolist()


def test_reencoded_documents(spark, folder, texts):
    library = Tokenizer.from_file(tokenizer_path())
    got = {r.doc_id: r[1:] for r in reencoded_documents(spark, folder).collect()}
    assert len(got) == len(texts) + 1
    for k, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert got[k] == (len(ids), *digests)


def test_encoding_of_an_empty_table_and_decoding_of_null_ids(spark):
    empty = spark.createDataFrame([], ROW)
    assert decode_documents(encode_documents(empty, tokenizer_path()), tokenizer_path()).count() == 0
    null = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.text for r in decode_documents(null.coalesce(1), tokenizer_path()).collect()] == [None, ""]


def _aligned(text, library, pieces, a_bytes, b_bytes):
    """Groups of (A ids, B ids) by comparing every end of one side with those of the other."""
    whole = b" " + (text or "").encode()
    a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
    if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
        return []
    a_ends, b_ends = ({int(end): k for k, end in enumerate(np.cumsum([len(spelled[i]) for i in ids]), 1)}
                      for ids, spelled in ((a, a_bytes), (b, b_bytes)))
    groups, p, q = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a[p:a_ends[end]], b[q:b_ends[end]]))
        p, q = a_ends[end], b_ends[end]
    return groups


def test_aligned_tokens(spark, folder, texts):
    library = Tokenizer.from_file(tokenizer_path())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    names = [pieces.id_to_piece(k) for k in range(pieces.get_piece_size())]
    spelled = [bytes([int(n[3:5], 16)]) if pieces.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
    rows = {k: _aligned(text, library, pieces, vocabulary_bytes(library), spelled) for k, text in {**texts, None: "no id"}.items()}
    links = {k: Counter((a, b) for x, y in groups for a in x for b in y) for k, groups in rows.items()}
    counts = Counter(link for found in links.values() for link in found)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    got = {r.doc_id: r[1:] for r in aligned_tokens(spark, folder).collect()}
    assert len(got) == len(rows) and sum(not groups for groups in rows.values()) > 3
    for k, groups in rows.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        found = links[k]
        assert got[k] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
                          sum(n for (a, b), n in found.items() if counts[a, b] == most[a]), sum(n * counts[link] for link, n in found.items()),
                          sha256(text.encode()).hexdigest() if groups else "")


def test_links_beyond_the_broadcast_table(spark, folder, monkeypatch):
    whole = aligned_tokens(spark, folder).collect()
    monkeypatch.setattr("hazardlake.llm.token_groups.BROADCAST_LINKS", 20)
    monkeypatch.setattr("hazardlake.llm.token_groups.LARGE_GROUP", 2)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_documents(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    part = weigh_links(aligned.withColumn("extra", F.lit(1))).collect()
    assert {(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in part} == {(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in whole}
    assert all(r.extra == 1 for r in part)
    assert weigh_links(align_documents(spark.createDataFrame([], ROW), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))).count() == 0


def test_one_group_over_a_long_text():
    """Tokens of two that never end together but at the end of the text."""
    a, b = np.arange(2, 100_001, 2), np.append(np.arange(1, 100_000, 2), 100_000)
    a_last, b_last = group_ends(a, b)
    assert set(a_last) == set(b_last) == {len(b) - 1}
