import os
import random

import pytest
from tokenizers import Tokenizer

from rowcheck.llm import tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_has_the_count_of_its_own_encoding(path):
    library, counter = Tokenizer.from_file(path), tokens.PrefixCounter(open(path, encoding="utf-8").read())
    parts = ["hello", " world", "'re", "'", "r", "  ", "\n\n", " ", "<|endoftext|>", "<|endo", "!!", "123", "é", " \t", "日本", "²", "’s", "\x1c", "\xa0"]
    draw = random.Random(1)
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 7)))
        expected = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.prefixes(text) == expected, text


def test_counts_and_cuts_of_a_column(spark, texts, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(t,) for t in [*texts, "x" * 3000]], "text string")
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    for r in docs.select("text", tokens.token_counts(spark, docs["text"], path, 5).alias("c")).collect():
        assert r.c.n_tokens == count(r.text)
        assert count((r.text or "")[: r.c.fits]) <= 5 and (r.c.fits == len(r.text or "") or r.c.n_tokens > 5)


def test_a_text_without_a_break_is_cut_inside(path):
    library, counter = Tokenizer.from_file(path), tokens.PrefixCounter(open(path, encoding="utf-8").read())
    draw = random.Random(2)
    for text in ["".join(draw.choices("abcdeé", k=9000)), "one two " + "x" * 90_000, "日本語" * 3000]:
        total, fits = counter.fitting(text, 1000)
        count = lambda k: len(library.encode(text[:k], add_special_tokens=False).ids)
        assert total == count(len(text)) and 990 <= count(fits) <= 1000


def test_other_vocabularies_are_refused(path):
    other = os.path.join(os.path.dirname(path), "word_bpe_49k.json")
    with pytest.raises(ValueError):
        tokens.PrefixCounter(open(other, encoding="utf-8").read())
