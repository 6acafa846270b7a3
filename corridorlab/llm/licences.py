"""Licence notices inside documents.

Two findings are joined.  Fixed phrases are searched word for word.  Notices,
which people shorten and reword, are found by diagonal voting: every rolling
``GRAM``-word window of a document is joined to the places where a notice has
the same words.  Windows that come from one copy of a notice agree, up to the
words left out or put in, in the offset between the two places, the diagonal.
Votes are summed per diagonal, neighbouring diagonals are merged, and a merged
span is a notice when enough of the notice's words are found there.

The notices are a fixed short list, so they are broadcast.

Defined results: a null or empty text has no words, no label and score 0;
rows that are equal in ``doc_id`` and text get equal results; extra columns
pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridorlab.functions.text import let
from corridorlab.llm.benchmark_leaks import row_key
from corridorlab.llm.text import plain_words

#: Phrases and the labels they prove.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wording of licence notices, by label.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "This project is licensed under the terms of the MIT license"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
GRAM = 3
#: Diagonals this near each other belong to one copy of a notice.
DIAGONAL_GAP = 2
#: Share of a notice's words that must be found.
LEAST_COVERAGE = 0.7


def notice_grams(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``(notice, label, notice_words, place, gram)`` for every gram."""
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text")) for i, (label, text) in enumerate(notices)]
    words = spark.range(1).select(F.inline(F.array(*rows))).select("notice", "label", plain_words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.size("w") - GRAM)
    return words.select("notice", "label", F.size("w").alias("notice_words"), "w", F.explode(starts).alias("place")).select(
        "notice", "label", "notice_words", "place", F.array_join(F.slice("w", F.col("place") + 1, GRAM), " ").alias("gram")
    )


def phrase_places(words: Column) -> Column:
    """``(place, label)`` wherever all words of a phrase stand in a row."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def label_at(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in PHRASES.items():
            same = F.lit(True)
            for k, word in enumerate(phrase.split()):
                same = same & F.coalesce(F.get(words, i + k) == word, F.lit(False))
            found = F.when(same, F.lit(label)).otherwise(found)
        return found

    places = F.transform(words, lambda w, i: F.struct(i.cast("bigint").alias("place"), label_at(i).alias("label")))
    holds = lambda t: reduce(Column.__or__, [t.contains(f" {phrase} ") for phrase in PHRASES])
    return F.when(let(text, holds), F.filter(places, lambda p: p["label"].isNotNull())).otherwise(
        F.array().cast("array<struct<place:bigint,label:string>>")
    )


def notices_found(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``(_row, label, start, stop, coverage)``: verified notice spans, in
    words of the document."""
    grams = notice_grams(documents.sparkSession, notices)
    keyed = grams.withColumn("key", F.xxhash64(F.split("gram", " ")))
    words = documents.select(row_key().alias("_row"), plain_words(F.col("text")).alias("w"))
    hashes = F.transform("w", lambda w, i: F.xxhash64(F.slice("w", i + 1, GRAM)))
    hits = (
        words.select("_row", F.posexplode(hashes).alias("at", "key"))
        .join(F.broadcast(keyed), "key")
        .select("_row", "notice", "label", "notice_words", "at", "place", (F.col("at") - F.col("place")).alias("diagonal"))
    )
    votes = hits.groupBy("_row", "notice", "label", "notice_words", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("stop")
    )
    along = Window.partitionBy("_row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DIAGONAL_GAP, F.lit(False)).cast("int")
    merged = (
        votes.withColumn("apart", apart)
        .withColumn("copy", F.sum("apart").over(along))
        .groupBy("_row", "notice", "label", "notice_words", "copy")
        .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + (GRAM - 1))))))
    return (
        merged.withColumn("coverage", covered / F.col("notice_words"))
        .where(F.col("coverage") >= LEAST_COVERAGE)
        .select("_row", "label", "start", (F.col("stop") + GRAM).alias("stop"), "coverage")
    )


def scan(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The documents with ``n_words``, ``phrases`` (places and labels of the
    fixed phrases), ``notices`` (verified spans), ``labels`` and ``score``,
    the share of the best notice that is found, 1 for a phrase."""
    found = (
        notices_found(documents, notices)
        .groupBy("_row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "stop", "label", "coverage"))).alias("notices"))
    )
    phrases = let(
        plain_words(F.col("text")),
        lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), phrase_places(w).alias("phrases")),
    )
    rows = documents.withColumn("_row", row_key()).withColumn("_found", phrases).join(found, "_row", "left")
    none = F.array().cast("array<struct<start:int,stop:int,label:string,coverage:double>>")
    rows = rows.withColumns(
        {"n_words": F.col("_found.n_words"), "phrases": F.col("_found.phrases"), "notices": F.coalesce("notices", none)}
    )
    labels = F.array_sort(F.array_union(F.col("phrases.label"), F.col("notices.label")))
    best = F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)))
    return rows.withColumns({"labels": labels, "score": best}).drop("_row", "_found")
