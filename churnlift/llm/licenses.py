"""License notices in texts: exact phrases, and blocks that contain most of a notice's words.

The second search is an exact set-similarity join of all text blocks with the notices:
a block matches if it has at least ``CONTAINED`` of a notice's distinct words.  Words
are ordered from rare to frequent over the whole corpus.  A match must then hold one of
the first few words of the notice (prefix filter), have enough words (length
filter), and after the first word found, enough of the notice must be left (positional filter).

Related licenses share most of their words.  So a match needs the words that tell a license
apart, and where two notices match the same words, the one that explains more of them stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlift.llm.tables import map_text, read_documents

#: Phrases that name a license by themselves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices of common licenses, and passages from the licenses' own texts: label, words that a match
#: must hold, and the passage.
NOTICES = (
    ("gpl", "gnu", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "gnu", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "gnu", "The GNU General Public License is a free, copyleft license for software and other kinds of works. "
                   "The licenses for most software and other practical works are designed to take away your freedom"),
    ("gpl", "gnu", "The licenses for most software are designed to take away your freedom to share and change it. By "
                   "contrast, the GNU General Public License is intended to guarantee your freedom"),
    ("lgpl", "gnu lesser", "This library is free software; you can redistribute it and/or modify it under the terms of "
                           "the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "gnu lesser", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl", "gnu lesser", "This version of the GNU Lesser General Public License incorporates the terms and conditions "
                           "of version 3 of the GNU General Public License, supplemented by the additional permissions"),
    ("agpl", "gnu affero", "This program is free software: you can redistribute it and/or modify it under the terms of "
                           "the GNU Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "gnu affero", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("agpl", "gnu affero", "The GNU Affero General Public License is a free, copyleft license for software and other "
                           "kinds of works, specifically designed to ensure cooperation with the community"),
    ("apache", "apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License"),
    ("apache", "licensor", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as "
                           "defined by Sections 1 through 9 of this document. \"Licensor\" shall mean the copyright owner"),
    ("mit", "associated", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                          "and associated documentation files"),
    ("isc", "fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                   "is hereby granted, provided that the above copyright notice and this permission notice appear"),
    ("boost", "organization", "Permission is hereby granted, free of charge, to any person or organization obtaining a "
                              "copy of the software and accompanying documentation covered by this license"),
    ("bsd", "redistributions", "Redistribution and use in source and binary forms, with or without modification, are "
                               "permitted provided that the following conditions are met: Redistributions of source code"),
    ("mpl", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl", "mozilla", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
                       "\"License\"); you may not use this file except in compliance with the License"),
    ("mpl", "contributor", "\"Contributor\" means each individual or legal entity that creates, contributes to the "
                           "creation of, or owns Covered Software. \"Contributor Version\" means the combination"),
    ("artistic", "package", "This license establishes the terms under which a given free software Package may be copied, "
                            "modified, distributed, and/or redistributed. The intent is that the Copyright Holder "
                            "maintains some artistic control"),
    ("artistic", "package", "The intent of this document is to state the conditions under which a Package may be copied, "
                            "such that the Copyright Holder maintains some semblance of artistic control"),
    ("unlicense", "unencumbered", "This is free and unencumbered software released into the public domain. Anyone is free "
                                  "to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("cc0", "waived", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                      "rights to this work"),
    ("cc0", "jurisdictions", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright "
                             "and Related Rights (defined below) upon the creator and subsequent owner(s)"),
    ("reserved", "reserved", "All rights reserved. No part of this publication may be reproduced, distributed or "
                             "transmitted in any form or by any means without the prior written permission of the publisher"),
    *((label, f"commons {name.replace('-', ' ')}".lower(), passage.format(name))
      for label, name in (
          ("cc-by", "Attribution"),
          ("cc-by-sa", "Attribution-ShareAlike"),
          ("cc-by-nc", "Attribution-NonCommercial"),
          ("cc-by-nd", "Attribution-NoDerivatives"),
          ("cc-by-nd", "Attribution-NoDerivs"),
          ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
          ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
          ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivs"))
      for passage in (
          "This work is licensed under a Creative Commons {} 4.0 International License",
          "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
          "conditions of this Creative Commons {} 4.0 International Public License")),
)
CONTAINED = 0.8
#: A notice gives way to one that matches more words, among them this share of its own.
EXPLAINED = 0.8
#: Blocks have so many words and start at every half of that, so that a notice of up to half the
#: size lies within one, however its lines are broken.
BLOCK_WORDS = 80

#: Keeps ASCII digits and letters (A-Z as a-z) and all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32
                   for b in range(256))

REPORT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def notice_word_counts(docs: DataFrame, notices=NOTICES) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs: one number per such word."""
    wanted = frozenset(w for *_, text in notices for w in words_of(text))
    found = map_text(docs.select("text"), lambda: lambda text: ([w.decode() for w in wanted.intersection(words_of(text))],),
                     T.StructType([T.StructField("words", T.ArrayType(T.StringType()))]))
    rows = found.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(wanted, 0) | {r["word"].encode(): r["count"] for r in rows}


def notice_search(counts: dict[bytes, int], notices=NOTICES,
                  contained: float = CONTAINED) -> Callable[[list[bytes]], list[tuple[int, int, frozenset]]]:
    """A function that gives, for the words of a text, every match as (block, notice, shared words)."""
    prepared, by_word = [], {}
    for _, telling, text in notices:
        ordered = sorted(set(words_of(text)), key=lambda w: (counts[w], w))
        needed = -(-round(contained * 1000) * len(ordered) // 1000)
        for position, word in enumerate(ordered[:len(ordered) - needed + 1]):
            by_word.setdefault(word, []).append((len(prepared), position))
        prepared.append((ordered, needed, frozenset(words_of(telling))))
    rare = frozenset(by_word)

    def search(words: list[bytes]) -> list[tuple[int, int, frozenset]]:
        found = []
        if rare.isdisjoint(words):
            return found
        step = BLOCK_WORDS // 2
        for number, start in enumerate(range(0, max(len(words) - step, 1), step)):
            block = set(words[start:start + BLOCK_WORDS])
            first: dict[int, int] = {}
            for word in rare & block:
                for notice, position in by_word[word]:
                    first[notice] = min(position, first.get(notice, position))
            for notice, position in sorted(first.items()):
                ordered, needed, telling = prepared[notice]
                if len(block) < needed or len(ordered) - position < needed or not telling <= block:
                    continue
                shared = frozenset(w for w in ordered[position:] if w in block)
                if len(shared) >= needed:
                    found.append((number, notice, shared))
        return found

    return search


def best_labels(found: list[tuple[int, int, frozenset]], notices=NOTICES) -> dict[str, float]:
    """The best share of a notice by label, from the matches of a text in order.

    A match gives way to one of another license in the same or a neighbouring block that
    explains its words and more.
    """
    near: dict[int, list[tuple[int, frozenset]]] = {}
    for number, notice, shared in found:
        near.setdefault(number, []).append((notice, shared))
    best: dict[str, float] = {}
    for number, notice, shared in found:
        label, _, text = notices[notice]
        if not any(notices[other][0] != label and len(more) > len(shared)
                   and len(more & shared) >= EXPLAINED * len(shared)
                   for n in (number - 1, number, number + 1) for other, more in near.get(n, [])):
            best[label] = max(best.get(label, 0.0), len(shared) / len(set(words_of(text))))
    return best


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """First word and label of every place where a phrase stands."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = line.find(wanted)
        while at >= 0:
            found.append((line.count(b" ", 0, at), label))
            at = line.find(wanted, at + 1)
    return sorted(found)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licenses of every row of ``docs``: all columns but text, and the fields of ``REPORT``.

    The score is 1 where a phrase stands, else the best share of a notice found, else 0.  A null text
    has no words.  Columns with the names of new ones are replaced.
    """
    counts = notice_word_counts(docs)

    def build():
        search = notice_search(counts)

        def report(text):
            words = words_of(text)
            places, shares = phrase_places(words), best_labels(search(words))
            base = {label for _, label in places}
            return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                    ",".join(sorted(base)), ",".join(sorted(base | shares.keys())),
                    1.0 if places else max(shares.values(), default=0.0))

        return report

    return map_text(docs, build, REPORT)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return find_licenses(read_documents(spark, folder))
