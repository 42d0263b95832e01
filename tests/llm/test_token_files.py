"""Token files against the tokenizer itself, and packed numbers against their originals."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import token_files

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("width", [1, 3, 16, 17, 31, 32])
def test_packing_is_reversible(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001, dtype=np.uint64)
    data = token_files.pack(ids, width)
    assert len(data) == -(-1001 * width // 8) and (token_files.unpack(data, 1001, width) == ids).all()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_files_hold_the_tokenizers_ids(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BATCH_IDS", 50)
    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, token_files.TOKENIZER_FILE))
    rows = [(None, "no id"), (None, None), (-4, ""), (7, "same id"), (7, "same id, other text"), (2**40, "x" * 200_000),
            (9, "<|endoftext|>A <|STARTOFTEXT|> ẖ H̱ ́a \x1c\x85  İ Σς x　y., ,. it's we'LL 123"),
            (10, "".join(map(chr, range(1, 600)))), *((i, f"Text number {i}\nof  many") for i in range(20, 90))]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, ids string").repartition(3)
    folder = str(tmp_path / "ids")
    token_files.write_ids(docs, TOKENIZERS, folder, end_id=1, documents_per_file=20)
    got = sorted(token_files.read_ids(spark, folder).collect(), key=lambda row: row.start)
    wanted = [(i, [*whole.encode(text or "", add_special_tokens=False).ids, 1]) for i, text in rows]
    found = [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in got]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert [row.doc_id for row in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [row.start for row in got] == [0, *np.cumsum([row.n_tokens for row in got])[:-1]]

    files = [name for name in os.listdir(folder) if name.startswith("part-")]
    assert len(files) > 2
    everything = np.concatenate([ids for _, ids in found])
    for name in files:
        with open(os.path.join(folder, name), "rb") as file:
            one = token_files.TokenFile(file)
            last = len(one.doc_ids) - 1
            row = next(row for row in got if row.doc_id == one.doc_ids[last])
            assert one.document(last).tolist() == np.frombuffer(row.token_ids, "<u4").tolist()
            start = row.start - int(one.ends[last - 1])
            assert one.ids(2, 5).tolist() == everything[start + 2:start + 5].tolist()


def test_blocks_are_read_alone():
    ids = np.arange(3 * token_files.BLOCK_IDS + 10) % 50_000
    rows = token_files.file_rows(iter([(pa.array([5]), [ids])]), 3, 16)
    file = token_files.TokenFile(io.BytesIO(b"".join(row + b"\n" for row in rows)))
    assert (file.number, file.doc_ids, len(file.offsets)) == (3, [5], 4)
    for first, last in ((0, 1), (65_530, 65_545), (131_072, 131_072), (190_000, len(ids))):
        assert (file.ids(first, last) == ids[first:last]).all()


def test_no_documents_give_no_files(spark, tmp_path):
    if not TOKENIZERS:
        pytest.skip("TOKENIZER_DIR is not set")
    token_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), TOKENIZERS, str(tmp_path / "none"))
    assert token_files.read_ids(spark, str(tmp_path / "none")).count() == 0
