"""Token alignment against sets of byte offsets on made-up texts."""

import hashlib
from collections import Counter
from functools import cache

import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimforge.llm import alignment
from claimforge.llm.queries import tokenizer_file
from tests.llm.test_corpus_operators import corpus

TEXTS = [*corpus(), "if (a) {;\r\n  b();\r }\r\n", "a▁b", " lead", "\n first", "<s> </s> <unk>", "a  \n  b\t\tc", None, "", "a", "a"]


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")


@cache
def libraries(files):
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    return a, b


def tokens(text, files):
    """(id, bytes) of every token of both tokenizers, from whole texts."""
    a, b = libraries(files)
    byte = alignment.byte_of_character()
    of_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    of_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
            for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
    whole = (" " + text).encode()
    return (of_a, of_b) if b"".join(t for _, t in of_a) == b"".join(t for _, t in of_b) == whole else ([], [])


def spans(own):
    end, out = 0, []
    for i, t in own:
        out.append((i, end, end + len(t)))
        end += len(t)
    return out


def expected(texts, files):
    linked, rows = [], []
    for text in texts:
        a, b = map(spans, tokens(text, files) if text else ([], []))
        links, first = [], 0
        for i, s, e in a:
            while first < len(b) and b[first][2] <= s:
                first += 1
            k = first
            while k < len(b) and b[k][1] < e:
                links.append((i, b[k][0]))
                k += 1
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        parts, at = [], [0, 0]
        for end in ends:
            part = []
            for side, own in enumerate((a, b)):
                start = at[side]
                while at[side] < len(own) and own[at[side]][2] <= end:
                    at[side] += 1
                part.append(",".join(str(own[k][0]) for k in range(start, at[side])))
            parts.append("|".join(part))
        linked.append(links)
        rows.append([len(a), len(b), len(ends), len(links), hashlib.sha256(";".join(parts).encode()).hexdigest() if a else ""])
    counts = Counter(link for links in linked for link in set(links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(*row[:4], sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), row[4])
            for row, links in zip(rows, linked, strict=True)]


@pytest.mark.parametrize("table", [4_000_000, 100])
def test_alignment_of_every_text(spark, files, monkeypatch, table):
    monkeypatch.setattr(alignment, "TABLE", table)
    texts = TEXTS if table > 100 else TEXTS[:6]  # small tables need many steps
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    out = {r["doc_id"]: tuple(r)[1:] for r in alignment.alignment_table(docs, *files).collect()}
    assert [out[i] for i in range(len(texts))] == expected(texts, files)
    assert table == 100 or {TEXTS.index(t) for t in ("a▁b", None, "")} <= {i for i, r in out.items() if r == (0, 0, 0, 0, 0, 0, "")}


def test_alignment_of_an_empty_table(spark, files):
    assert alignment.alignment_table(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
