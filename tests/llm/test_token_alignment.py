"""Token alignment against a plain version that encodes whole texts and compares all pairs."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fareplane.llm import token_alignment

SCHEMA = "doc_id long, text string, block string, n_a string"


def made_up_rows() -> list[tuple]:
    """Invented texts with split characters, odd white space, a space mark, nulls and repeats."""
    texts = [
        "The quick brown fox, isn't it?", "naïve café ꙮꙮ 日本語 ａｂ", "  two  spaces\n\n  and\ttabs   x ", "emoji 😀😀👩‍💻 <|endoftext|> </s> <0x41>",
        "a▁b can't be read back", "▁", None, "", " ", "\n", "x\0y\x01", "unprecedentedly antidisestablishmentarianism " * 40, "1234567 3.14159e-10", "ﬁ ½ ꝏ é é",
    ]
    return [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id here", None, None), (0, texts[0], "x", "y")]


def token_ranges(pieces: list[bytes]) -> list[tuple[int, int]]:
    at, out = 0, []
    for piece in pieces:
        out.append((at, at := at + len(piece)))
    return out


def plain_alignment(rows, byte_file, piece_file):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True
    a.decoder = decoders.ByteLevel()
    links, docs = Counter(), []
    for doc_id, text, *_ in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [token_alignment.byte_level_bytes(a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            docs.append((doc_id, [], [], [], ""))
            continue
        at_a, at_b = token_ranges(bytes_a), token_ranges(bytes_b)
        linked = [(x, y) for x, (s, e) in zip(ids_a, at_a) for y, (t, f) in zip(ids_b, at_b) if s < f and t < e]
        links.update(linked)
        groups, last = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (s, _) in zip(ids, at) if last <= s < end) for ids, at in ((ids_a, at_a), (ids_b, at_b))))
            last = end
        docs.append((doc_id, ids_a, ids_b, linked, ";".join(groups)))
    best = defaultdict(int)
    for (_, y), n in links.items():
        best[y] = max(best[y], n)
    return Counter(
        (d, len(x), len(y), g.count(";") + 1 if g else 0, len(k), sum(links[p] == best[p[1]] for p in k), sum(links[p] for p in k), g) for d, x, y, k, g in docs
    )


@pytest.mark.parametrize("block_bytes", [1, 32 << 20])
def test_alignment_equals_whole_texts_compared_pairwise(spark, block_bytes):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(1 if block_bytes == 1 else 3)
    got = Counter(tuple(r) for r in token_alignment.align(docs, *files, block_bytes=block_bytes).collect())
    assert got == plain_alignment(made_up_rows(), *files)


def test_files_hold_few_blocks_however_much_one_task_reads(spark, tmp_path, monkeypatch):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    monkeypatch.setattr(token_alignment, "new_run_dir", lambda *_: str(tmp_path))
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert token_alignment.align(docs, *files, block_bytes=1).count() == len(made_up_rows())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    held = [pq.ParquetFile(x).metadata.num_rows for x in (tmp_path / "blocks").glob("*.parquet")]
    assert sum(held) > 4 and max(held) <= 4


def test_no_rows_give_no_rows(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.align(spark.createDataFrame([], SCHEMA), *files).collect() == []
