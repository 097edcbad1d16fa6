"""Licence notices in documents, by a classifier trained on the notices' usual wording."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.llm.words import combine, find_words, slices, text_buffer

# Names under which a family's licences are cited.
NAMES = {
    "Apache": ["the Apache License, Version 2.0", "the Apache 2.0 license", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["the MIT License", "an MIT license", "the MIT License (MIT)", "MIT"],
    "BSD": ["the BSD license", "a BSD-style license", "the BSD 3-Clause License", "the 2-Clause BSD License"],
    "GPL": ["the GNU General Public License, version 3", "the GNU General Public License version 2 or later",
            "the GNU GPL v3", "GPL-3.0", "the GPL"],
    "LGPL": ["the GNU Lesser General Public License, version 3", "the GNU LGPL", "LGPL-2.1"],
    "AGPL": ["the GNU Affero General Public License, version 3", "the GNU AGPL", "AGPL-3.0"],
    "MPL": ["the Mozilla Public License, version 2.0", "the Mozilla Public License", "MPL-2.0"],
    "CC BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC BY-SA": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC BY-NC": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["CC0 1.0", "the CC0 1.0 Universal public domain dedication"],
}
PHRASES = [
    "Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This file is licensed under {}.",
    "Distributed under the terms of {}.", "This program is free software under {}.", "Available under {}.",
    "The source code is published under {}; see the LICENSE file.", "License: {}",
]
# Paragraphs of licence texts and of the notices that licences ask for, and sentences that stand alone.
SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
        "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
        "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version."],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See "
        "the License for the specific language governing permissions and limitations under the License."],
    "All rights reserved": ["All rights reserved.", "Copyright. All rights reserved.", "Copyright 2020 by the author. "
                            "All rights reserved.", "© 2019 All rights reserved."],
}
# Licence talk of no listed family, and ordinary uses of its words.
UNKNOWN = [
    "Licensed under the terms of the vendor agreement.", "This software is subject to a proprietary license.",
    "Use is governed by the accompanying license terms.", "Released under a custom license, see LICENSE.txt.",
    "This material is licensed under an agreement with the publisher.", "Published under the terms of an open license.",
    "Distributed under a commercial license.", "License: other", "Licensed under the Sun Community Source License.",
]
PROSE = [
    "He lost his driving license after the accident.", "The city grants a license to every taxi.",
    "The public was invited to the general assembly.", "All seats were reserved for the guests.",
    "The right to vote is guaranteed to all citizens.", "She studied at MIT before she moved to Boston.",
    "The Apache helicopter landed near the base.", "Two versions of the story were published.",
    "The program starts at nine and is free for children.", "They worked under the terms of the treaty.",
]

STEPS = 300
# Paragraphs of the corpus that serve as further examples of prose, and their greatest length.
PROSE_SAMPLE = 2000
PROSE_CHARS = 20_000
CONFIRMED = 0.6
# Sentences longer than this are also judged in overlapping windows of so many words.
WINDOW = 24
_PUNCTUATION = r"[!-/:-@\[-`{-~©–—“”„]+"


@dataclass
class Model:
    """Weights by label and term, the calibrated scale of scores, and the word pairs of
    each family's notices."""

    labels: list[str]
    terms: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    scale: float
    pairs: dict[str, np.ndarray]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and word pairs of each text: text number, fingerprint, whether it is a pair."""
    words = find_words(pc.replace_substring_regex(texts, _PUNCTUATION, " "), lower=True)
    row = words.row_of_word()
    pair = combine(words.key, 2)
    inside = row[:-1] == row[1:] if len(row) else np.zeros(0, dtype=bool)
    return (np.concatenate([row, row[:-1][inside]]), np.concatenate([words.key, pair[inside]]),
            np.repeat([False, True], [len(row), int(inside.sum())]))


def _features(row: np.ndarray, key: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of each known term, once per text."""
    at = np.minimum(np.searchsorted(terms, key), len(terms) - 1)
    known = terms[at] == key
    return np.divmod(np.unique(row[known] * len(terms) + at[known]), len(terms))


def _logits(row: np.ndarray, feature: np.ndarray, length: np.ndarray, weights: np.ndarray,
            bias: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(row, w[feature], len(length)) / length for w in weights], 1) + bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(prose: list[str]) -> Model:
    """Fit logistic regression to the built-in notices and the given paragraphs of prose.

    One example in five is left out of the fit and sets the scale of the scores at which
    the probabilities suit it best."""
    examples = [(p.format(n), family) for family, names in NAMES.items() for p, n in product(PHRASES, names)]
    examples += [(s, family) for family, sentences in SENTENCES.items() for s in sentences * 4]
    examples += [(s, "unknown") for s in UNKNOWN * 4] + [(s, "prose") for s in PROSE * 4 + prose]
    labels = sorted({label for _, label in examples})
    row, key, is_pair = _terms(pa.array([x for x, _ in examples]))
    terms, times = np.unique(key, return_counts=True)
    terms = terms[times > 1]
    target = np.eye(len(labels))[[labels.index(label) for _, label in examples]]
    n = len(examples)
    fitted = np.arange(n) % 5 > 0
    length = np.sqrt(np.maximum(1, np.bincount(row, minlength=n)))
    of, feature = _features(row, key, terms)
    share = np.where(target.sum(0) > 0, 1 / np.maximum(1, target.sum(0)), 0)[target.argmax(1)] * fitted
    weights, bias = np.zeros((len(labels), len(terms))), np.zeros(len(labels))
    for _ in range(STEPS):
        error = (_softmax(_logits(of, feature, length, weights, bias)) - target) * share[:, None]
        step = np.stack([np.bincount(feature, (e / length)[of], len(terms)) for e in error.T])
        weights -= 4 * step + 1e-4 * weights
        bias -= error.sum(0)
    logits, left = _logits(of, feature, length, weights, bias), ~fitted
    scales = np.linspace(0.5, 8, 31)
    loss = [-np.log((_softmax(s * logits[left]) * target[left]).sum(1) + 1e-12).mean() for s in scales]
    pairs = {}
    for family in [*NAMES, "All rights reserved"]:
        own = np.array([label == family for _, label in examples])
        pairs[family] = np.unique(key[is_pair & own[row]])
    return Model(labels, terms, weights, bias, float(scales[int(np.argmin(loss))]), pairs)


def classify(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label number, probability and, for families, the share of the text's word pairs
    that the family's notices have."""
    row, key, is_pair = _terms(texts)
    n = len(texts)
    length = np.sqrt(np.maximum(1, np.bincount(row, minlength=n)))
    chance = _softmax(model.scale * _logits(*_features(row, key, model.terms), length, model.weights, model.bias))
    label = chance.argmax(1)
    match = np.zeros(n)
    for i, name in enumerate(model.labels):
        if name in model.pairs and (label == i).any():
            use = is_pair & (label == i)[row]
            hit = np.bincount(row[use], np.isin(key[use], model.pairs[name]), n)
            match = np.where(label == i, hit / np.maximum(1, np.bincount(row[use], minlength=n)), match)
    return label, chance[np.arange(n), label], match


def split_lines(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The sentences of lines that have several, windows of long sentences, and the line of each."""
    marked = pc.replace_substring_regex(lines, r"([.!?;:][\"'”’»)\]]*)[ \t]+", "\\1\n")
    parts = pc.split_pattern(marked, "\n")
    sentences, line = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    several = pc.list_value_length(parts).to_numpy()[line] > 1
    long = np.flatnonzero(pc.count_substring_regex(sentences, r"[ \t]+").to_numpy() >= WINDOW)
    windows, of = [], []
    for i, sentence in zip(line[long].tolist(), sentences.take(pa.array(long)).to_pylist()):
        words = sentence.split()
        for at in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
            windows.append(" ".join(words[at:at + WINDOW]))
            of.append(i)
    return (pa.concat_arrays([sentences.filter(pa.array(several)), pa.array(windows, sentences.type)]),
            np.concatenate([line[several], np.array(of, dtype=line.dtype)]))


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Paragraphs (lines) that state a licence.

    Returns ``id``, ``line`` (from 0), ``start`` and ``stop`` (byte offsets), ``family``,
    ``probability`` and ``template_match``.  A family is reported if the classifier finds
    it likelier than prose and than other licence talk, and if three fifths of the word
    pairs occur in the family's notices.  The paragraph is judged as a whole, by sentence
    and, where sentences are long, by window; the best match counts.  Licence talk without a
    confirmed family is ``unknown``.

    Null, empty and short texts have no notices.  Repeated rows give repeated results.
    The classifier learns ordinary prose from ``PROSE_SAMPLE`` whole paragraphs at most, one
    each of documents drawn by a hash of id and text; longer ones than ``PROSE_CHARS`` are not drawn.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    draw = F.xxhash64("id", "text")
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(draw, F.size(lines)).cast("int"))
    sample = [r.line for r in texts.where("text is not null").select(draw.alias("draw"), line.alias("line"))
              .where(F.length("line").between(1, PROSE_CHARS)).orderBy("draw", "line").limit(PROSE_SAMPLE).collect()]
    first = train([])
    plain = [x for x, label in zip(sample, classify(pa.array(sample, pa.string()), first)[0])
             if first.labels[label] == "prose"] if sample else []
    model = docs.sparkSession.sparkContext.broadcast(train(plain))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = model.value.labels
        prose, unknown = names.index("prose"), names.index("unknown")
        for batch in slices(batches):
            lines = pc.split_pattern(batch.column("text").cast(pa.large_string()).fill_null(""), "\n")
            flat, row = lines.flatten(), pc.list_parent_indices(lines).to_numpy()
            parts, line = split_lines(flat)
            label, chance, match = (np.concatenate(x) for x in zip(classify(parts, model.value), classify(flat, model.value)))
            line = np.append(line, np.arange(len(flat)))
            _, offsets = text_buffer(flat)
            start = offsets[:-1] + np.arange(len(flat))
            begin = np.searchsorted(row, np.arange(batch.num_rows))
            size = np.diff(offsets)
            wrong = (label != prose) & (label != unknown) & (match < CONFIRMED)
            # Prose with a stray licence word is no notice: some of it must match.
            good = np.flatnonzero((label != prose) & (size[line] > 0) & ~(wrong & (match < CONFIRMED / 2)))
            named = (label[good] != unknown) & ~wrong[good]
            good = good[np.lexsort((match[good], named, line[good]))]
            best = good[np.append(np.diff(line[good]) != 0, True)[:len(good)]]
            found = line[best]
            of = row[found]
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(of)), "line": found - begin[of],
                "start": start[found] - start[begin[of]], "stop": (start + size)[found] - start[begin[of]],
                "family": pa.array([names[unknown if w else x] for x, w in zip(label[best], wrong[best])], pa.string()),
                "probability": chance[best], "template_match": match[best]})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, line long, start long, stop long, family string, probability double, "
                                  "template_match double")
