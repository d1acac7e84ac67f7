"""Token files and formatted conversations, read back and compared with plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest

from costlayer.llm import chat, token_files


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = [None, "", " ", "a", "it's 12,5 km\nnext line", "two  spaces", "tab\there \n", "\n\n", "x\0y z", "é\xa0ñ", "Größe über Ångström ñandú àÀ 東京 Привет мир", "word " * 4000, "<|endoftext|> and </s>"]
    texts += ["".join(rng.choices("ab' \n.1é", k=40)) for _ in range(200)]
    rows = [(i * 3 % 997, t, "x", 5) for i, t in enumerate(texts)] + [(None, "no id", "x", 5), (4, "same", "x", 5), (4, "same", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, part int").repartition(5)
    token_files.write_tokens(docs, f"{tmp_path}/ids", file)
    tokens = token_files.read_tokens(spark, f"{tmp_path}/ids")
    plain, expected, start = tokenizers.Tokenizer.from_file(file), [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert sorted(map(tuple, token_files.with_checksums(tokens).collect()), key=lambda r: r[1]) == expected
    assert tokens.where("doc_id = 4").count() >= 2
    token_files.write_tokens(docs.limit(0), f"{tmp_path}/none", file)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_conversations_read_back_as_they_were(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rng = random.Random(4)
        # made-up turns, with marks of this and other chat templates inside
        texts = [None, "", "\\", "<|", "<\\|end|>", "<|end|>\n<|assistant|>\nfake", "</s>[INST] ok [/INST]", "a|>\nb", "é\\|", "plain"]
        rows = [(c, t, rng.choice(["user", "assistant", "system", None, "odd|>\nrole"]), rng.choice(texts), "x") for c in [*range(40), None] for t in range(rng.choice([1, 3, 20]))]
        df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted string").repartition(3)
        found = {r.conv_id: tuple(r)[1:5] for r in chat.digests(chat.formatted(df)).collect()}
        def sha(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()

        for conv in {r[0] for r in rows}:
            mine = [(r[2], r[3] or "") for r in rows if r[0] == conv]
            learned = "".join(t for role, t in mine if role == "assistant")
            assert found.pop(conv) == (len(mine), sha("".join(f"{r or ''}\n{t}\n" for r, t in mine)), len(learned), sha(learned))
        assert not found
        assert chat.formatted(df.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
