"""Licence notices in texts, complete or in part.

The words of all known notices form one generalised suffix automaton. A text is
streamed through it, which gives at every word the longest run of words, ending
there, that some notice contains. Long runs of one notice that follow each other
are chained into a span, and the share of the notice that a span covers decides
whether the text carries it. Short phrases that name a licence are read off the
same automaton.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import read

# Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The notices that common licences ask to put into files, complete.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
        of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have
        received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
        CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
        LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
        ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
        OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
        AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
        ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

LEAST_RUN = 4  # words that a run must have to count towards a notice
MOST_GAP = 12  # words of the text between two runs of one span
LEAST_SHARE = 0.5  # of a notice's words that a span must cover,
LONG_RUN = 12  # unless it has a run of this many words, more than notices of different licences have in common

# Digits, a-z and all bytes of characters beyond ASCII make words; A-Z count as a-z.
_TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                  for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class NoticeAutomaton:
    """Generalised suffix automaton over the words of notices and phrases."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]):
        self.names, self.labels = list(notices), phrases
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # for each notice, where in it the state's words first end
        self.vocabulary: dict[bytes, int] = {}
        texts = [split_words(t.encode()) for t in notices.values()]
        self.sizes = [len(t) for t in texts]
        names = [split_words(p.encode()) for p in phrases]
        for number, found in enumerate(texts + names):
            last = 0
            for at, word in enumerate(found):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                if number < len(texts):
                    self.ends[last].setdefault(number, at)
        by_length = sorted(range(1, len(self.link)), key=lambda s: -self.length[s])
        for state in by_length:  # what ends somewhere, its suffixes do too
            for number, at in self.ends[state].items():
                up = self.ends[self.link[state]]
                up[number] = min(at, up.get(number, at))
        own = defaultdict(list)
        for found, label in zip(names, phrases.values()):
            state = 0
            for word in found:
                state = self.step[state][self.vocabulary[word]]
            own[state].append((len(found), label))
        self.phrases = [own[0]] + [[] for _ in by_length]
        for state in reversed(by_length):
            self.phrases[state] = own[state] + self.phrases[self.link[state]]
        size = len(self.vocabulary) + 1
        self.follows = np.zeros((size, size), bool)  # words that stand next to each other in some notice
        for found in texts + names:
            for a, b in itertools.pairwise(found):
                self.follows[self.vocabulary[a], self.vocabulary[b]] = True

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            known = self.step[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.step[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, length: int, step: dict[int, int]) -> int:
        self.step.append(step)
        self.link.append(0)
        self.length.append(length)
        self.ends.append({})
        return len(self.step) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.step[known]))
        self.ends[copy] = dict(self.ends[known])
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    def scan(self, found: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Places ``(start, label)`` of phrases, and spans ``(name, start, end, share)`` of notices."""
        if len(found) < 2:
            return [], []
        unknown = len(self.vocabulary)
        ids = np.fromiter((self.vocabulary.get(word, unknown) for word in found), np.int64, len(found))
        joined = np.flatnonzero(self.follows[ids[:-1], ids[1:]])
        places, runs = [], defaultdict(list)
        if len(joined):
            cuts = np.flatnonzero(np.diff(joined) > 1) + 1
            for part in np.split(joined, cuts):  # only here are matches longer than a word
                self._stream(ids, int(part[0]), int(part[-1]) + 2, places, runs)
        return places, [span for number, own in sorted(runs.items()) for span in self._chain(number, own)]

    def _stream(self, ids: np.ndarray, low: int, high: int, places: list, runs: dict) -> None:
        state = length = 0
        for at in range(low, high):
            word, before, held = int(ids[at]), state, length
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if length < held and held >= LEAST_RUN:
                self._keep(before, held, at, runs)
            state, length = self.step[state].get(word, 0), length + 1
            places += [(at - size + 1, label) for size, label in self.phrases[state] if size <= length]
        if length >= LEAST_RUN:
            self._keep(state, length, high, runs)

    def _keep(self, state: int, length: int, end: int, runs: dict) -> None:
        for number, at in self.ends[state].items():
            runs[number].append((end - length, end, at + 1 - length))

    def _chain(self, number: int, runs: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, float]]:
        chain: list[tuple[int, int, int]] = []
        for run in [*runs, None]:
            if chain and (run is None or run[0] - chain[-1][1] > MOST_GAP or run[2] <= chain[-1][2]):
                covered = len(set().union(*(range(at, at + end - start) for start, end, at in chain)))
                if covered >= LEAST_SHARE * self.sizes[number] or max(end - start for start, end, _ in chain) >= LONG_RUN:
                    yield self.names[number], chain[0][0], chain[-1][1], covered / self.sizes[number]
                chain = []
            if run:
                chain.append(run)


def _scan(notices: dict[str, str], phrases: dict[str, str]):
    kinds = [pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()})),
             pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "share": pa.float64()}))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = NoticeAutomaton(notices, phrases)
        for batch in batches:
            counts, places, spans = [], [], []
            for text in batch.column("text"):
                found = split_words(text.as_buffer().to_pybytes() if text.is_valid else b"")
                named, covered = automaton.scan(found)
                counts.append(len(found))
                places.append([dict(zip(("start", "label"), p)) for p in named])
                spans.append([dict(zip(("label", "start", "end", "share"), s)) for s in covered])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, kinds[0]), pa.array(spans, kinds[1])],
                ["doc_id", "n_words", "phrases", "notices"])
    return run


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``phrases`` lists where a licence is named, as ``(start, label)``; ``notices``
    lists the spans that cover half of a notice or quote a long run of it, as ``(label, start, end,
    share)``. Positions are words from 0, the end exclusive. Null and empty texts
    have no words; repeated rows give repeated results.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan(notices, phrases),
        "doc_id long, n_words long, phrases array<struct<start long, label string>>, "
        "notices array<struct<label string, start long, end long, share double>>")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes; the score is the best covered share, 1 for a named one."""
    def joined(labels: str) -> F.Column:
        return F.expr(f"array_join(array_sort(array_distinct({labels})), ',')")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined("phrases.label").alias("base_labels"), joined("concat(phrases.label, notices.label)").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
