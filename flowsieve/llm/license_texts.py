"""Built-in license catalog: full texts of short licenses, digests of long ones, and standard headers and notices."""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "All rights reserved."

# SPDX identifier -> (category, aliases used in license notices).
NAMES = {
    "0BSD": ("permissive", ["BSD Zero Clause", "Zero-Clause BSD"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "Modified BSD", "New BSD"]),
    "ISC": ("permissive", []),
    "MIT": ("permissive", ["Expat"]),
    "Unlicense": ("public-domain", []),
    "Zlib": ("permissive", []),
}

# License family -> (category, versions, aliases). The SPDX identifier is "<family>-<version>".
VERSIONED_NAMES = {
    "AGPL": ("copyleft", ["3.0"], ["GNU AGPL", "GNU Affero General Public"]),
    "Apache": ("permissive", ["1.1", "2.0"], ["Apache Software"]),
    "BSL": ("permissive", ["1.0"], ["Boost Software"]),
    "CC-BY": ("permissive", ["3.0", "4.0"], ["Creative Commons Attribution"]),
    "CC-BY-NC": (
        "non-commercial",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial"],
    ),
    "CC-BY-NC-ND": (
        "non-commercial",
        ["4.0"],
        ["Creative Commons Attribution-NonCommercial-NoDerivatives"],
    ),
    "CC-BY-NC-SA": (
        "non-commercial",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial-ShareAlike"],
    ),
    "CC-BY-ND": (
        "no-derivatives",
        ["4.0"],
        ["Creative Commons Attribution-NoDerivatives"],
    ),
    "CC-BY-SA": (
        "copyleft",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-ShareAlike"],
    ),
    "CC0": ("public-domain", ["1.0"], ["Creative Commons Zero"]),
    "EPL": ("weak-copyleft", ["1.0", "2.0"], ["Eclipse Public"]),
    "GPL": ("copyleft", ["2.0", "3.0"], ["GNU GPL", "GNU General Public"]),
    "LGPL": (
        "weak-copyleft",
        ["2.1", "3.0"],
        ["GNU LGPL", "GNU Lesser General Public"],
    ),
    "MPL": ("weak-copyleft", ["1.1", "2.0"], ["Mozilla Public"]),
}

# License texts and templates.
WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE {who} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

{WARRANTY_DISCLAIMER.format(who="AUTHORS OR COPYRIGHT HOLDERS")}"""

UNLICENSE = f"""This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
copyright interest in the software to the public domain. We make this dedication for the benefit of the public at
large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.

{WARRANTY_DISCLAIMER.format(who="AUTHORS")}

For more information, please refer to <https://unlicense.org>"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_CLAUSES = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
]

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} License for more details.

You should have received a copy of the {name} License along with this {work}. If not, see
<https://www.gnu.org/licenses/>."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Identifier, category and canonical digest of each long license as published. Where present, a second entry
# covers the text up to "END OF TERMS AND CONDITIONS", since many copies omit the appendix.
LONG_LICENSES = [
    (
        "Apache-2.0",
        "permissive",
        "4ec945fe81dfb75c7d4dced438925b1a58e0772b4f70be5c1be469e538c04115",
    ),
    (
        "Apache-2.0",
        "permissive",
        "c5a8266adae50e6664952f941281a23090425126dff807ed438062b5605be5d3",
    ),
    (
        "Artistic-1.0-Perl",
        "weak-copyleft",
        "ec443afdc4066302c3b887107c853e1f9f53a7651a2deb7d7373a7902512d8d4",
    ),
    (
        "CC0-1.0",
        "public-domain",
        "1f7bc33bae78c120bef7732f6413cb95442e677f60dcece778a27674dca520ad",
    ),
    (
        "GFDL-1.2",
        "copyleft",
        "213b5ddc2e23d707b4001f2135e884e8dc237452a49413a251c358c36fadb8df",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        "eaa708d94b3053dd464d850b8d6bfed1b6de98d07e7302f5a61c5e1e6bb935f2",
    ),
    (
        "GPL-1.0",
        "copyleft",
        "84727f0a3f223cfd3721f8def286af31a8f8d530bc8f552578de14d802d9fce7",
    ),
    (
        "GPL-1.0",
        "copyleft",
        "055ce843a970124c348a86a2b2b3e784b09cd448dc28b977e0f480bff2d89efd",
    ),
    (
        "GPL-2.0",
        "copyleft",
        "aa8594f5d01ee163b57f7775bc17568b3edc766f686a5d152d93eda23c338c33",
    ),
    (
        "GPL-2.0",
        "copyleft",
        "0e3c16a3c1ae41190e6d7777c6b4f7e2fb574300290acd9a633cbdd265c422d6",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "b6f815fceb1158f075b4253b20eadbeed99e5c4c19e39c3ce062d2983e91f713",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "3e9d20764d54e8987cafc05d37160f005f8c148daa608dcac28739facfdda7b9",
    ),
    (
        "LGPL-2.0",
        "weak-copyleft",
        "9bca1d26d8d7f66ba933ccea2819fa0a16e6abcf8f7d19547e2cee0939917668",
    ),
    (
        "LGPL-2.0",
        "weak-copyleft",
        "9f82fa8738b12e7f3fd54e0af4bade9f9dc72d29e2be1a8da307c93ae2e0a51e",
    ),
    (
        "LGPL-2.1",
        "weak-copyleft",
        "9e00e3baab6661f136c4d922e6333590f448284454c08972d8b2360d5ae3c65c",
    ),
    (
        "LGPL-2.1",
        "weak-copyleft",
        "2a833196c62b401c94c13e3654751605929e34c08a3f5458957e9dacf7f63b3c",
    ),
    (
        "LGPL-3.0",
        "weak-copyleft",
        "9e369942608276ed2e294e88f1b0f850fa7a34933943411396e187f4e0cf6c39",
    ),
    (
        "MPL-1.1",
        "weak-copyleft",
        "3b460f2b47fae4297b8d607d700245c4a7621cac823f83b17eb57f47bbfb0758",
    ),
    (
        "MPL-2.0",
        "weak-copyleft",
        "f22d2d4138d846864c91754c18f38023767e394b8a8a8c9c1edbf9126b13fe01",
    ),
]


def _iter_license_bodies() -> Iterator[tuple[str, str]]:
    yield from {
        "0BSD": ISC.format(condition=""),
        "Apache-2.0": APACHE_HEADER,
        "BSD-2-Clause": BSD.format(clauses="\n\n".join(BSD_CLAUSES[:2])),
        "BSD-3-Clause": BSD.format(clauses="\n\n".join(BSD_CLAUSES)),
        "ISC": ISC.format(condition=ISC_CONDITION),
        "MIT": MIT,
        "MPL-2.0": MOZILLA_HEADER,
        "Unlicense": UNLICENSE,
        "Zlib": ZLIB,
    }.items()
    for family, work_type in product(("AGPL", "GPL", "LGPL"), ("library", "program")):
        _, versions, aliases = VERSIONED_NAMES[family]
        for version in versions:
            yield f"{family}-{version}", GNU_HEADER.format(
                work=work_type, name=aliases[-1], version=version.removesuffix(".0")
            )


def _iter_license_titles() -> Iterator[tuple[str, str, list[str]]]:
    """Yield the identifier, category and title variants of each license."""
    for identifier, (category, aliases) in NAMES.items():
        yield identifier, category, [
            title
            for name in (identifier, *aliases)
            for title in (name, f"{name} License")
        ]
    for family, (category, versions, aliases) in VERSIONED_NAMES.items():
        templates = [
            "{} {}",
            "{} {} License",
            "{} v{}",
            "{} License {}",
            "{} License, Version {}",
        ]
        templates += ["{} {} International License"] if family.startswith("CC") else []
        for version in versions:
            variants = product(
                templates,
                (family, *aliases),
                dict.fromkeys([version, version.removesuffix(".0")]),
            )
            yield f"{family}-{version}", category, [
                template.format(name, version_label)
                for template, name, version_label in variants
            ]


def iter_catalog_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, category, text)`` for every text in the catalog."""
    yield "LicenseRef-All-Rights-Reserved", "proprietary", ALL_RIGHTS_RESERVED
    for identifier, category, titles in _iter_license_titles():
        texts = [
            f"SPDX-License-Identifier: {identifier}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        texts += [f"Licensed under {title}" for title in titles]
        headings = [
            "",
            *map(
                "".join,
                product(
                    ("", "The "),
                    titles * (identifier in NAMES),
                    ("", f" ({identifier})"),
                ),
            ),
        ]
        for body in (
            body for body_id, body in _iter_license_bodies() if body_id == identifier
        ):
            texts += map(
                "\n".join, product(headings, ("", ALL_RIGHTS_RESERVED), [body])
            )
            texts += [
                paragraph
                for paragraph in body.split("\n\n")
                if _identifies_license(identifier, paragraph, body)
            ]
        yield from ((identifier, category, text) for text in texts)


def _identifies_license(identifier: str, paragraph: str, body: str) -> bool:
    """Return whether a paragraph is enough to identify the license.

    This is normally the first paragraph. BSD licenses share theirs, so only the third clause qualifies.
    """
    return (
        paragraph == BSD_CLAUSES[2]
        if identifier.startswith("BSD")
        else body.startswith(paragraph)
    )
