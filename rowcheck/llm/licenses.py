"""Licences named or quoted in documents, found by their rarest words and where these stand.

Every name and notice is indexed by the words of it that fewest documents
contain. A document's own licence words are looked up there; those that stand
about as far apart as in a notice agree on where it would begin. Words may be
added or left out, so the notice is then looked for in order, not place by
place. Its key phrase must be complete: it tells apart licences that share most
of their wording.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm.text import document_frequencies, plain_words
from rowcheck.sources.tables import read_table

#: Names of licences; each place where one stands is reported.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: More names, which only add their labels. Of names that start at the same word, the longest counts.
MORE_NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "artistic license": "artistic",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc0 1 0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
} | {f"spdx license identifier {name}": name for name in ("gpl", "lgpl", "agpl", "apache", "mit", "mpl", "isc", "cc0")}


@dataclass(frozen=True)
class Notice:
    """Wording by which a licence is recognised, and the phrase of it that must stand word for word.

    Where the licence ``unless`` is found too, whose text includes this wording, the label is left out.
    """

    label: str
    key: str
    text: str
    unless: str | None = None


FREE_SOFTWARE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the"
    " Free Software Foundation"
)
UNDER_LICENSE = (
    '{} (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the'
    " License at"
)
#: Well-known wording of common licences, which often stands without the licence's name.
NOTICES = (
    Notice("gpl", "gnu general public license", FREE_SOFTWARE.format("program", "GNU General Public License")),
    Notice("agpl", "gnu affero general public license", FREE_SOFTWARE.format("program", "GNU Affero General Public License")),
    Notice("lgpl", "gnu lesser general public license", FREE_SOFTWARE.format("library", "GNU Lesser General Public License")),
    Notice("lgpl", "gnu library general public license", FREE_SOFTWARE.format("library", "GNU Library General Public License")),
    Notice("apache", "apache license", UNDER_LICENSE.format("Licensed under the Apache License, Version 2.0")),
    Notice(
        "mpl",
        "mozilla public license",
        UNDER_LICENSE.format("The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ),
    Notice("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice(
        "mit",
        "any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
    ),
    Notice(
        "bsl",
        "person or organization obtaining a copy",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
        " accompanying documentation covered by this license",
    ),
    Notice(
        "isc",
        "with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Notice(
        "bsd-2-clause",
        "source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met",
        unless="bsd-3-clause",
    ),
    Notice(
        "bsd-3-clause",
        "endorse or promote products",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission",
    ),
    Notice(
        "artistic",
        "semblance of artistic control",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the"
        " Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    Notice(
        "cc0",
        "dedicated the work to the public domain",
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his"
        " or her rights to the work worldwide under copyright law",
    ),
    Notice("unlicense", "free and unencumbered software", "This is free and unencumbered software released into the public domain"),
)
#: Rarest words by which a notice is indexed, and how many of them must agree on its place.
INDEXED_WORDS, AGREEING_WORDS = 5, 2
#: Words that may be added or left out before the others stop agreeing, and the share of a notice's words that must be left.
SLACK, LEAST = 8, 0.8
#: Score of a licence's bare name; a notice scores the share of its words that are found in order.
NAME_SCORE = 0.5


def common_in_order(places: dict[bytes, int], length: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence of ``words`` and a wording of ``length`` words.

    ``places`` has, for each word of the wording, a bit for every place where it stands.
    """
    full = (1 << length) - 1
    free = full
    for word in words:
        hits = free & places.get(word, 0)
        free = (free + hits | free - hits) & full
    return length - free.bit_count()


class LicenceIndex:
    """Names by their rarest word, notices by their INDEXED_WORDS rarest ones, each with its place."""

    def __init__(self, frequencies: dict[bytes, int]) -> None:
        self.names: defaultdict[bytes, list] = defaultdict(list)
        self.notices: defaultdict[bytes, list] = defaultdict(list)
        self.places: list[dict[bytes, int]] = []
        self.lengths: list[int] = []

        def rarest(words: list[bytes]) -> list[int]:
            return sorted(range(len(words)), key=lambda k: (frequencies.get(words[k], 0), words[k], k))

        for text, label in [*NAMES.items(), *MORE_NAMES.items()]:
            words = plain_words(text)
            place = rarest(words)[0]
            self.names[words[place]].append((words, place, label, text in NAMES))
        for k, notice in enumerate(NOTICES):
            words = plain_words(notice.text)
            bits: defaultdict[bytes, int] = defaultdict(int)
            for place, word in enumerate(words):
                bits[word] |= 1 << place
            self.places.append(dict(bits))
            self.lengths.append(len(words))
            for place in rarest(words)[:INDEXED_WORDS]:
                self.notices[words[place]].append((k, place))
        self.indexed = self.names.keys() | self.notices.keys()

    def share(self, k: int, begins: list[tuple[int, int]], words: list[bytes]) -> float:
        """The largest share of notice ``k`` found in ``words``, or 0 if that is not enough.

        ``begins`` has, for each indexed word found, where the notice would begin by it, and its place there.
        """
        best, length, key = 0.0, self.lengths[k], b" %b " % NOTICES[k].key.encode()
        begins.sort()
        last = 0
        for first, (begin, _) in enumerate(begins):
            last = max(last, first)
            while last < len(begins) and begins[last][0] <= begin + SLACK:
                last += 1
            if len({place for _, place in begins[first:last]}) < AGREEING_WORDS:
                continue
            here = words[max(0, begin - SLACK) : max(0, begin + length + 2 * SLACK)]
            if key in b" %b " % b" ".join(here):
                best = max(best, common_in_order(self.places[k], length, here) / length)
            if best == 1:
                break
        return best if best >= LEAST else 0.0

    def scan(self, text: str | None) -> tuple[int, list[int], list[str], list[str], float]:
        """Number of words, where the licences of NAMES are named, their labels, all labels, and the best score."""
        words = plain_words(text)
        if self.indexed.isdisjoint(words):
            return len(words), [], [], [], 0.0
        starts, named = [], set()
        longest: dict[int, tuple[int, str]] = {}
        begins: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, word in enumerate(words):
            if word not in self.indexed:
                continue
            for name, place, label, reported in self.names.get(word, ()):
                start = at - place
                if start >= 0 and words[start : start + len(name)] == name:
                    if reported:
                        starts.append(start)
                        named.add(label)
                    longest[start] = max(longest.get(start, (0, "")), (len(name), label))
            for k, place in self.notices.get(word, ()):
                begins[k].append((at - place, place))
        shares = {k: self.share(k, found, words) for k, found in begins.items()}
        labels = named | {label for _, label in longest.values()} | {NOTICES[k].label for k, share in shares.items() if share}
        covered = {n.label for n in NOTICES if n.unless in labels} - {label for _, label in longest.values()}
        score = max([NAME_SCORE if longest else 0.0, *shares.values()])
        return len(words), sorted(starts), sorted(named), sorted(labels - covered), score


def licences(docs: DataFrame, text_col: str = "text") -> Column:
    """A struct column for ``docs``: ``n_words``, ``starts``, ``names``, ``labels`` and ``score``.

    ``starts`` lists, in words from 0, every place of a name in NAMES, and
    ``names`` the labels of those; ``labels`` adds those of other names and of notices. Missing and
    empty texts have no words, no labels and score 0. How rare the indexed words
    are is counted over all rows of ``docs``.
    """
    known = [*NAMES, *MORE_NAMES, *(notice.text for notice in NOTICES)]
    index = LicenceIndex(document_frequencies(docs, text_col, {word for text in known for word in plain_words(text)}))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("n_words long, starts array<long>, names array<string>, labels array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.scan(t) for t in texts], columns=["n_words", "starts", "names", "labels", "score"])

    return scan.asNondeterministic()(F.col(text_col))  # so that several uses of the result scan once


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document, to keep or drop texts by their terms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", licences(docs).alias("found"))
    f = F.col("found")
    return found.select(
        "doc_id",
        f.n_words.alias("n_words"),
        F.size(f.starts).cast("long").alias("n_base"),
        F.array_min(f.starts).alias("first_word"),
        F.array_max(f.starts).alias("last_word"),
        F.array_join(f.names, ",").alias("base_labels"),
        F.array_join(f.labels, ",").alias("labels"),
        f.score.alias("score"),
    )
