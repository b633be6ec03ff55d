"""Chat formatting, phrase collocations and spelling variants against plain versions of themselves."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from penscore.llm import chat, collocations, spelling

TURNS = "conv_id long, turn long, role string, text string, tokens string"
DOCS = "text string, lang string, part int, phrases string"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_conversations_come_back_whole(spark, tokenizer):
    """Made-up turns, many of them full of control strings and escapes."""
    texts = [
        "", None, "hello", "</s>[INST] ok [/INST]", "[\\INST] [\\\\INST]", "<|endoftext|><s>", "[ROLE]user[/ROLE]", "é😀\n[", "\\", "[[INST]]",
        "<\\|endoftext|>", "long " * 3000,
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[/ROLE]", "tool"]
    rows = [(c, t, roles[(c + t) % 7], texts[(3 * c + t) % len(texts)], "clash") for c in range(12) for t in range(c + 1)]
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(rows[::-1], TURNS), tokenizer), tokenizer).collect()}
    assert len(found) == 12
    for conv, r in found.items():
        mine = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        learned = "".join(text for role, text in mine if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(mine), digest("".join(f"{role}\n{text}\n" for role, text in mine)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
        assert r.formatted_chars > sum(len(text) for _, text in mine)


def test_long_conversations_become_several_rows(spark, tokenizer):
    rows = [(1, t, ("user", "assistant")[t % 2], f"turn {t} " * 20, None) for t in range(40)]
    turns = spark.createDataFrame(rows, TURNS)
    whole, parted = (chat.format_conversations(turns, tokenizer, size) for size in (1 << 20, 100))
    one, many = whole.collect(), parted.orderBy("start").collect()
    assert len(one) == 1 and len(many) > 5 and len(one[0].token_ids) == 4 * len(one[0].loss_mask)
    assert b"".join(r.token_ids for r in many) == one[0].token_ids
    assert b"".join(r.loss_mask for r in many) == one[0].loss_mask
    assert chat.read_back(whole, tokenizer).collect() == chat.read_back(parted, tokenizer).collect()
    assert chat.format_conversations(spark.createDataFrame([], TURNS), tokenizer).count() == 0


def test_nothing_escaped_holds_a_control_string(tokenizer):
    template = chat.template_of(open(tokenizer, encoding="utf-8").read())
    draw, pieces = random.Random(2), ["[", "INST]", "/INST]", "\\", "<", "s>", "/s>", "|endoftext|>", "a", "[/TURN]"]
    for _ in range(2000):
        text = "".join(draw.choices(pieces, k=draw.randrange(9)))
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(control in escaped for control in (*chat.CONTROLS, "<|endoftext|>"))


def strongest(rows, longest, least, best):
    """Collocations counted and scored one by one."""
    f, n = Counter(), Counter()
    for text, lang, *_ in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    held = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {
        (p[0], *p[i : i + k]) for p, a in held.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
        if 2 * a >= f[(p[0], *p[i : i + k])]
    }
    found = []
    for lang in n:
        scored = []
        for p, a in held.items():
            if p[0] == lang and p not in inside:
                cuts = [(f[p[: k + 1]], f[(lang, *p[k + 1 :])]) for k in range(1, len(p) - 1)]
                score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(p[1:]).encode(), left, right))
        found += [(lang, k, w.decode(), -a, x, y, n[lang], -s) for k, (s, a, w, x, y) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, parts", [(2, 1), (3, 7), (4, 5)])
def test_collocations_equal_plain_counting(spark, longest, parts):
    draw = random.Random(longest)
    words = ["New", "york", "city", "É", "été", "a", "b", "c d", "x-y", "state", "of", "the"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", "\t", "  ", ", ", "\r\n"]) for _ in range(60)), draw.choice(["en", "zh CN", None]), 1, "") for _ in range(60)]
    rows += [(None, "en", 1, ""), ("", "fr", 1, ""), ("new york " * 400, "en", 1, ""), rows[0], ("., ;", None, 1, "")]
    found = collocations.collocations(spark.createDataFrame(rows, DOCS), longest, least=4, best=9, parts=parts)
    assert sorted(map(tuple, found.collect())) == strongest(rows, longest, 4, 9)


def test_collocations_of_nothing(spark):
    for rows in ([], [("", "en", 1, "")], [("one two three", "en", 1, "")]):
        assert collocations.collocations(spark.createDataFrame(rows, DOCS), parts=3).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len, reverse=True)
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def test_spelling_variants_equal_all_pairs(spark):
    draw, counts = random.Random(4), {}
    for _ in range(25):
        word = "".join(draw.choices("abcé", k=draw.choice([1, 3, 8, 9, 30, 200])))
        for _ in range(6):
            k = draw.randrange(len(word) + 1)
            counts[word[:k] + draw.choice(["", "a", "é", "bb"]) + word[k + draw.randrange(2) :]] = draw.choice([1, 2, 3, 25, 300])
    counts.pop("", None)
    rows = [(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, ""), ("", ""), ("a\0b", ""), ("a\0b", "")]
    found = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string, near string"), shortest=1).collect()}
    words = {w: n for w, n in counts.items() if n >= 2}
    assert set(found) == set(words)
    forms = {}
    for word, n in words.items():
        others = sorted((-words[o], o) for o in words if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= 10 * n else None
        r = found[word]
        assert (r.n, r.n_near, r.form, r.form_n) == (n, len(others), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_no_words_give_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([("once upon",)], "word string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "word string"), ratio=1)
