"""Find licence notices in texts with a generalised suffix automaton of their words.

The automaton holds every run of words of every notice.  Reading a text through
it gives, at each word, the longest run that ends there and occurs in some
notice (the matching statistics).  Runs of at least ``MIN_MATCH`` words are then
chained: runs that follow each other in the text and in the same notice form a
span, which counts if it covers enough of the notice.  So a notice is still
found when words were changed, added or left out.

Short phrases that name a licence are notices too, but count only when all
their words stand together.

Most words of a text start no run of two.  Those are skipped with array
operations on word hashes; only the rest walk the automaton word by word.

A null text counts as empty and has no matches.  Places are word numbers from 0,
ends exclusive.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm.batches import map_texts
from lexistream.llm.bytewords import ALPHANUMERIC, split_words, text_blocks
from lexistream.llm.tables import load

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences by which licences are granted or referred to, by label.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD License",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain"],
}

#: Words a run must have to take part in a span.
MIN_MATCH = 3
#: Words that may stand between two runs of a span.
MAX_GAP = 8
#: Share of a notice's words that a span must cover.
MIN_COVER = 0.8

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


class NoticeAutomaton:
    """A suffix automaton over several word sequences, with every place where each state's runs end."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        self.labels = [*phrases.values(), *(label for label, texts in notices.items() for _ in texts)]
        sequences = [words_of(t) for t in [*phrases, *(t for texts in notices.values() for t in texts)]]
        self.sizes, self.phrases = [len(s) for s in sequences], len(phrases)
        vocabulary = sorted({w for s in sequences for w in s})
        number = {w: i for i, w in enumerate(vocabulary)}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        self.pairs = np.zeros((len(vocabulary) + 1, len(vocabulary) + 1), bool)
        for k, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(map(number.__getitem__, sequence), 1):
                last = self._extend(last, word)
                self.ends[last].append((k, end))
            self.pairs[[number[w] for w in sequence[:-1]], [number[w] for w in sequence[1:]]] = True
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]].extend(self.ends[state])
        #: Phrases that end with the runs of each state.
        self.closed: list[list[int]] = [[] for _ in self.next]
        self.brief = np.zeros_like(self.pairs)
        for k, sequence in enumerate(sequences[: self.phrases]):
            state = 0
            for word in sequence:
                state = self.next[state][number[word]]
            self.closed[state].append(k)
            if len(sequence) < MIN_MATCH:
                self.brief[[number[w] for w in sequence[:-1]], [number[w] for w in sequence[1:]]] = True
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.closed[state] = self.closed[state] + self.closed[self.link[state]]
        (block,) = text_blocks(pa.array([" ".join(vocabulary)]))
        hashes = split_words(block, ALPHANUMERIC).hashes
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the state ``last`` and return the state of the whole sequence so far."""
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        own = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = own
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = own
            last = self.link[last]
        return own

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def number_words(self, hashes: np.ndarray) -> np.ndarray:
        """The automaton's number for each word hash; one past the last for a word in no notice."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], len(self.hashes))

    def read(self, words: list[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
        """Walk over word numbers.

        Returns the longest runs as (end, length, state), leaving out those that
        the next word extends, and phrases as (phrase, start).
        """
        runs, phrases, state, length = [], [], 0, 0
        for i, word in enumerate(words):
            before, longest = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if longest >= MIN_MATCH and length <= longest:
                runs.append((i, longest, before))
            phrases += [(k, i + 1 - self.sizes[k]) for k in self.closed[state] if self.sizes[k] <= length]
        return runs + [(len(words), length, state)] * (length >= MIN_MATCH), phrases

    def chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join one text's runs into spans (label, start, end, share of the notice covered)."""
        pieces = defaultdict(list)
        for end, length, state in runs:
            for k, place in self.ends[state]:
                if k >= self.phrases:
                    pieces[k].append((end - length, end, place - length, place))
        spans = []
        for k, found in pieces.items():
            start = stop = place = covered = 0
            for first, last, at, after in [*sorted(found), (1 << 62, 1 << 62, 0, 0)]:
                if covered and (first > stop + MAX_GAP or first >= stop and after <= place):
                    if covered >= MIN_COVER * self.sizes[k]:
                        spans.append((self.labels[k], start, stop, covered / self.sizes[k]))
                    covered = 0
                if not covered:
                    start, stop, place = first, first, at
                new = last - max(first, stop, first + place - at)  # words that the span doesn't have yet
                if new > 0:
                    stop, place, covered = last, after, covered + new
        return sorted(spans, key=lambda s: (s[1], s[2], s[0]))

    def segments(self, numbers: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words lie that can be part of a run of ``MIN_MATCH`` words or of a phrase: starts and ends."""
        linked = self.pairs[numbers[:-1], numbers[1:]]
        inner = texts[1:-1]
        linked[inner[(inner > 0) & (inner < len(numbers))] - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2] + 1
        short = np.concatenate([[0], np.cumsum(linked & self.brief[numbers[:-1], numbers[1:]])])
        kept = (ends - starts >= MIN_MATCH) | (short[ends - 1] > short[starts])
        return starts[kept], ends[kept]

    def scan(self, texts: pa.Array) -> list[list]:
        """For each text: its number of words, its phrases and its spans."""
        counts, phrases, spans = [], [[] for _ in texts], [[] for _ in texts]
        for block in text_blocks(texts):
            words = split_words(block, ALPHANUMERIC)
            counts += np.diff(words.texts).tolist()
            if len(words.hashes) < 2:
                continue
            numbers = self.number_words(words.hashes)
            starts, ends = self.segments(numbers, words.texts)
            owners = np.searchsorted(words.texts, starts, "right") - 1
            runs = defaultdict(list)
            for start, end, owner in zip(starts.tolist(), ends.tolist(), owners.tolist(), strict=True):
                offset = start - int(words.texts[owner])
                found, named = self.read(numbers[start:end].tolist())
                runs[owner] += [(offset + stop, length, state) for stop, length, state in found]
                phrases[block.first + owner] += [(self.labels[k], offset + at) for k, at in named]
            for owner, found in runs.items():
                spans[block.first + owner] = self.chain(found)
        return [counts, phrases, spans]


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    phrases: dict[str, str] | None = None,
    notices: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``phrases`` (label, start) and ``spans`` (label, start, end, cover) of every whole text."""
    automaton = NoticeAutomaton(phrases or PHRASES, notices or NOTICES)
    outputs = "n_words long, phrases array<struct<label:string,start:long>>, spans array<struct<label:string,start:long,end:long,cover:double>>"

    def compute(texts: pa.Array) -> list:
        counts, named, spans = automaton.scan(texts)
        name = lambda rows, keys: [[dict(zip(keys, r, strict=True)) for r in row] for row in rows]
        return [counts, name(named, ("label", "start")), name(spans, ("label", "start", "end", "cover"))]

    return map_texts(docs, text, outputs, lambda: compute, keep)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or granted in every document, with the places of the phrases that name one."""
    found = scan_licenses(load(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "spans.label")), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"),
        "spans",
    )
