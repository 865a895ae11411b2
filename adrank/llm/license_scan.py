"""Find licence notices in texts with a positional index of their rarest words.

The index lists, for each word of the notices' key phrases, in which notice and at which place it stands.
Only the rarest words of each phrase are looked up in a text: those with the highest inverse document
frequency in the corpus.  A word's place in the text less its place in the notice is where the notice would
start.  Where the lists of a notice's words agree on a start, its key phrase is compared in full, and the
rest of the notice tells how complete the copy is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adrank.llm.common import ascii_lower, bind, materialize, record, split_words

#: What separates words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases whose places are counted one by one: label and phrase.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
#: Notices as their licences word them: label, what stands before the key phrase, the key phrase, what follows.
NOTICES = [
    ("agpl-3.0", "licensed under the gnu", "affero general public license", "version 3"),
    ("apache-2.0", "licensed under the", "apache license version 2 0",
     "the license you may not use this file except in compliance with the license"),
    ("bsd", "", "redistribution and use in source and binary forms with or without modification are permitted",
     "provided that the following conditions are met"),
    ("cc-by", "licensed under a", "creative commons attribution", "4 0 international license"),
    ("cc-by-nc", "licensed under", "cc by nc", "4 0"),
    ("cc-by-nc", "licensed under a", "creative commons attribution noncommercial", "4 0 international license"),
    ("cc-by-nd", "licensed under", "cc by nd", "4 0"),
    ("cc-by-sa", "licensed under", "cc by sa", "4 0"),
    ("cc-by-sa", "licensed under a", "creative commons attribution sharealike", "4 0 international license"),
    ("cc0", "", "cc0 1 0 universal", "public domain dedication"),
    ("gpl", "", "this program is free software you can redistribute it and or modify it",
     "under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-2.0", "licensed under the gnu", "general public license version 2", ""),
    ("gpl-3.0", "licensed under the gnu", "general public license version 3", ""),
    ("lgpl", "licensed under the gnu", "lesser general public license", ""),
    ("mit", "released under the", "mit license", ""),
    ("mit", "", "permission is hereby granted free of charge to any person obtaining a copy",
     "of this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl-2.0", "this source code form is subject to the terms of the", "mozilla public license v 2 0", ""),
]
#: Rarest words of a key phrase whose postings are intersected.
RAREST = 2
#: A place in the list of notices and a start in the text share a number; starts may lie before the text.
_SHIFT = 1 << 40


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every text.

    Returns a row per row of ``docs``: doc_id, n_words, base_starts (where phrases of PHRASES stand,
    as words counted from 0, ascending), base_labels, labels (also those of NOTICES; both sorted) and score (how much of
    the most complete notice or phrase is in its place; 0 without any).  Null and empty texts have no words.
    Repeated rows stay; other columns are ignored.
    """
    parts = [(label, "", phrase, "", True) for label, phrase in PHRASES] + [(*notice, False) for notice in NOTICES]
    notices = [(label, before.split(), key.split(), after.split(), base) for label, before, key, after, base in parts]
    texts = docs.select("doc_id", split_words(ascii_lower(F.col("text")), GAP).alias("words"))
    frequency = _document_frequency(texts, sorted({word for _, _, key, _, _ in notices for word in key}))
    rarest = [sorted(range(len(key)), key=lambda k: (frequency.get(key[k], 0), key[k], k))[:RAREST]
              for _, _, key, _, _ in notices]
    table = F.array(*[record(label=F.lit(label), words=_words(before + key + after), skip=F.lit(len(before)),
                             key=_words(key), base=F.lit(base)) for label, before, key, after, base in notices])
    found = F.when(F.arrays_overlap("words", _words(sorted({key[r[0]] for (_, _, key, _, _), r in zip(notices, rarest)}))),
                   _verified(F.col("words"), table, notices, rarest))
    found = F.coalesce(found, F.array().cast("array<struct<label:string,start:int,base:boolean,share:double>>"))
    base = F.filter("found", lambda m: m.base)
    label = lambda matches: F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label)))
    return texts.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found")).select(
        "doc_id", "n_words", F.array_sort(F.transform(base, lambda m: m.start)).alias("base_starts"),
        label(base).alias("base_labels"), label(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m.share)), F.lit(0.0)).alias("score"))


def _words(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _document_frequency(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of the key phrases stands."""
    held = texts.select(F.explode(F.array_intersect("words", _words(vocabulary))).alias("word"))
    return {r.word: r["count"] for r in held.groupBy("word").count().collect()}  # a row per word of the phrases


def _verified(words: Column, table: Column, notices: list, rarest: list[list[int]]) -> Column:
    """The notices whose key phrase stands in ``words``: label, start, base and share."""
    postings: list[dict[str, list[int]]] = [{} for _ in range(RAREST)]
    for number, ((_, _, key, _, _), places) in enumerate(zip(notices, rarest)):
        for rank in range(RAREST):  # a phrase of one word has the same list twice
            place = places[min(rank, len(places) - 1)]
            postings[rank].setdefault(key[place], []).append(number * _SHIFT - place)

    def starts(w: Column, index: dict[str, list[int]]) -> Column:
        lists = F.create_map(*[c for word, numbers in index.items() for c in (
            F.lit(word), F.array(*[F.lit(n).cast("long") for n in numbers]))])
        hits = F.filter(F.transform(w, lambda word, k: record(k=k, word=word)), lambda h: h.word.isin(list(index)))
        return F.flatten(F.transform(hits, lambda h: F.transform(F.element_at(lists, h.word), lambda n: n + h.k)))

    def check(w: Column, agreed: Column) -> Column:
        def measure(n: Column) -> Column:
            number = F.floor((n + _SHIFT // 2) / _SHIFT).cast("int")
            return bind(F.get(table, number), lambda t: bind((n - number * F.lit(_SHIFT)).cast("int"), lambda start: record(
                label=t.label, start=start, base=t.base,
                whole=(start >= 0) & (F.slice(w, F.greatest(start, F.lit(0)) + 1, F.size(t.key)) == t.key),
                share=F.size(F.filter(F.transform(t.words, lambda word, k: (start - t.skip + k >= 0) & F.get(
                    w, F.greatest(start - t.skip + k, F.lit(0))).eqNullSafe(word)), lambda same: same)) / F.size(t.words))))
        return F.transform(F.filter(F.transform(agreed, measure), lambda m: m.whole), lambda m: m.dropFields("whole"))

    return bind(words, lambda w: bind(F.array_intersect(starts(w, postings[0]), starts(w, postings[1])),
                                      lambda agreed: check(w, agreed)))
