"""The default licence catalogue, used when a scan is not given a custom one."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Licence categories, ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Maps each SPDX identifier to its category and the aliases used in notices.
_LICENCE_NAMES = {
    "Unlicense": ("public-domain", []),
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"]),
    "MIT": ("permissive", ["Expat"]),
    "ISC": ("permissive", []),
    "Zlib": ("permissive", ["zlib/libpng"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD", "Modified BSD"]),
    "BSL-1.0": ("permissive", ["Boost Software License 1.0"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache Software License 2.0"]),
    "MPL-2.0": ("weak-copyleft", ["Mozilla Public License 2.0"]),
    "EPL-2.0": ("weak-copyleft", ["Eclipse Public License 2.0"]),
    "LGPL-2.1-only": (
        "weak-copyleft",
        ["LGPL 2.1", "GNU Lesser General Public License 2.1"],
    ),
    "LGPL-3.0-only": (
        "weak-copyleft",
        ["LGPL 3", "LGPLv3", "GNU Lesser General Public License 3"],
    ),
    "GPL-2.0-only": (
        "copyleft",
        ["GPL 2", "GPLv2", "GNU GPL 2", "GNU General Public License 2"],
    ),
    "GPL-3.0-only": (
        "copyleft",
        ["GPL 3", "GPLv3", "GNU GPL 3", "GNU General Public License 3"],
    ),
    "AGPL-3.0-only": (
        "copyleft",
        ["AGPL 3", "AGPLv3", "GNU Affero General Public License 3"],
    ),
}

# Maps each Creative Commons licence code to its category and full element names.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no-derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non-commercial", "Attribution-NonCommercial-NoDerivatives"),
}

# Standard templates: the full text of short licences and the file headers of long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org/>"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_LICENCE_TEMPLATES = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "Unlicense": _UNLICENSE,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "GPL-2.0-or-later": _GNU_HEADER.format(
        name="GNU General Public License", version=2
    ),
    "GPL-3.0-or-later": _GNU_HEADER.format(
        name="GNU General Public License", version=3
    ),
    "AGPL-3.0-or-later": _GNU_HEADER.format(
        name="GNU Affero General Public License", version=3
    ),
}


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield the identifier, category and text of every licence, header and one-line notice.

    Each template is yielded with and without a title. Its first paragraph is also yielded
    separately if no other template starts with the same paragraph.
    """
    first_paragraphs = [
        template.partition("\n\n")[0] for template in _LICENCE_TEMPLATES.values()
    ]
    for licence, category, names in _iter_licences():
        texts = [f"SPDX-License-Identifier: {licence}"]
        for name, prefix, suffix in product(
            names, ("Licensed under", "License:"), ("", "License")
        ):
            texts.append(f"{prefix} {name} {suffix}")
        if template := _LICENCE_TEMPLATES.get(licence):
            titles = ("", f"{licence} License", f"The {licence} License ({licence})")
            texts += [f"{title}\n\n{template}" for title in titles]
            if (
                first_paragraphs.count(first_paragraph := template.partition("\n\n")[0])
                == 1
            ):
                texts.append(first_paragraph)
        yield from (
            (licence, category, text) for text in [*texts, *_iter_full_texts(licence)]
        )
    yield "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."


def _iter_full_texts(licence: str) -> Iterator[str]:
    """Yield the text from ``licence_texts``, if any, with and without its title and appendix."""
    file = files("tabulark.llm") / "licence_texts" / f"{licence}.txt"
    if file.is_file():
        full_text = file.read_text(encoding="utf-8")
        for text in (full_text, full_text.partition("\n\n")[2]):
            yield text
            conditions, end_marker, appendix = text.partition(
                "END OF TERMS AND CONDITIONS"
            )
            if appendix:
                yield conditions + end_marker


def _iter_licences() -> Iterator[tuple[str, str, list[str]]]:
    for licence, (category, names) in _LICENCE_NAMES.items():
        yield licence, category, [licence, *names]
        if licence.endswith("-only"):
            yield licence.replace("only", "or-later"), category, [
                f"{name} or later" for name in names
            ]
    for (code, (category, elements)), version in product(
        _CREATIVE_COMMONS.items(), ("3.0", "4.0")
    ):
        licence, name = f"CC-{code}-{version}", f"Creative Commons {elements} {version}"
        yield licence, category, [
            licence,
            name,
            f"{name} International",
            f"{name} Unported",
        ]
