"""Token files and token alignment against the tokenizers' own output, one text at a time."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from payflow.llm import queries, token_alignment, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Invented texts with odd white space, special tokens as plain text, unusual letters and very long words.
TEXTS = ["The quick brown fox.", "The quick brown fox.", None, "", " ", "  two  blanks ", "tab\t and\n  line \r\n end\n", "it's we'll  'tis",
         "<|endoftext|> inside<|startoftext|>words", "ÉTÉ ﬁn é ́ 日本語の文章です ภาษาไทย", "▁lower block", "a  b　 c\x1c d", "x" * 500 + " y",
         "==== ---- ====" * 40, "\x00 zero", "🙂🙂 👩‍👩‍👧", "The the THE " * 300, "Don't, don't! DON'T?! 'sfoo, <|endoftext|>, x<|ENDOFTEXT|>. a\u0338= =\u0338, 7th. 7. ẞ. …. ab….", "İI ΣΑΣ. ΣΑΣ"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i, t, "other", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, file string, start int").repartition(3)


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents.write.parquet(f"{path}/documents.parquet")
    return path


def test_any_token_can_be_read_alone(tmp_path):
    ids = np.random.default_rng(1).choice(np.array([0, 255, 256, 49_407, 70_000, 2**32 - 1], np.uint32), 3000)
    path = str(tmp_path / "ids.tok")
    with open(path, "wb") as out:
        out.writelines(token_files.encode(ids))
    file = token_files.TokenFile(path)
    assert len(file) == 3000
    assert [file[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    for start, stop in ((0, 3000), (511, 513), (512, 1024), (2999, 3000), (40, 40)):
        assert file.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        file[3000]


@pytest.mark.parametrize("most_ids", [20, 1 << 23])
def test_files_give_back_what_the_tokenizer_says(spark, documents, folder, most_ids):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    expected, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((3 * i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    index = token_files.write_token_files(documents, f"{TOKENIZERS}/word_bpe_49k.json", end_id=1, most_ids=most_ids)
    assert sorted(map(tuple, token_files.read_token_files(index).collect())) == expected
    assert sorted(map(tuple, queries.stored_tokens(spark, folder).collect())) == expected


def test_documents_without_id_and_repeated_ids_keep_their_ids(spark):
    rows = spark.createDataFrame([(5, "b"), (None, "a"), (5, "b"), (None, None)], "doc_id long, text string")
    got = token_files.read_token_files(token_files.write_token_files(rows, f"{TOKENIZERS}/word_bpe_49k.json", end_id=1)).collect()
    assert sorted((r.start, r.n_tokens, r.doc_id or 0) for r in got) in ([(0, 2, 0), (2, 1, 0), (3, 2, 5), (5, 2, 5)], [(0, 1, 0), (1, 2, 0), (3, 2, 5), (5, 2, 5)])


def aligned_by_hand(texts):
    a_side, b_side = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    a_side.encode_special_tokens = True
    a_bytes = {i: token for token, i in token_alignment._byte_ranks(a_side.get_vocab(with_added_tokens=False), {"<|endoftext|>"}).items()}

    def b_bytes(i):
        return bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not text or b"".join(map(b_bytes, b)) != (" " + text).encode():
            found.append((0, 0, [], []))
            continue
        a_ends, b_ends = np.cumsum([len(a_bytes[i]) for i in a]), np.cumsum([len(b_bytes(i)) for i in b])
        groups, i, j = [], 0, 0
        for end in np.intersect1d(a_ends, b_ends):
            to_i, to_j = np.searchsorted(a_ends, end) + 1, np.searchsorted(b_ends, end) + 1
            groups.append((a[i:to_i], b[j:to_j]))
            i, j = to_i, to_j
        found.append((len(a), len(b), groups, [(x, y) for left, right in groups for x in left for y in right]))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    for n_a, n_b, groups, links in found:
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("limits", [{"units_a_block": 5, "pairs_a_part": 40}, {}])
def test_alignment_equals_the_whole_texts_tokens(spark, documents, limits):
    paths = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    got = sorted(tuple(r) for r in token_alignment.align(documents, *paths, **limits).collect())
    assert got == [(3 * i, *row) for i, row in enumerate(aligned_by_hand(TEXTS))]


def test_a_worker_opens_the_tokenizers_once_for_all_blocks_of_documents():
    paths = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    assert token_alignment._aligner(*paths) is token_alignment._aligner(*paths)


def test_merging_many_frames_adds_up_pairs(monkeypatch):
    monkeypatch.setattr(token_alignment, "FRAME", 4)
    random, runs, expected = np.random.default_rng(2), [], Counter()
    for _ in range(9):
        pairs = np.unique(random.integers(0, 60, 40))
        expected.update(dict.fromkeys(pairs.tolist(), 2))
        frames = [pairs[i : i + 4] for i in range(0, len(pairs), 4)]
        runs.append(([int(f[0]) for f in frames], [token_alignment._pack(np.stack([f, f * 0 + 2])) for f in frames]))
    got = [row for part in token_alignment.merged(runs) for row in zip(*(x.tolist() for x in part))]
    assert {(pair, total) for pair, _, total in got} == set(expected.items())
    assert len(got) == sum(expected.values()) // 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    paths = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    assert token_alignment.align(none, *paths).collect() == []
    assert token_files.read_token_files(token_files.write_token_files(none, f"{TOKENIZERS}/word_bpe_49k.json", end_id=1)).collect() == []
