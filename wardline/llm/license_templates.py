"""Templates for licence detection: standard public notices, titles and short licence texts."""

import itertools
from collections.abc import Iterator

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the
Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# SPDX ID, name, version and date of each GNU licence.
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
)
# Licences matched by title, keyed by SPDX ID.
_TITLES = {
    "Apache-1.1": "Apache Software License, Version 1.1",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CDDL-1.0": "Common Development and Distribution License (CDDL) Version 1.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "EUPL-1.2": "European Union Public Licence v 1.2",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "Zlib": "zlib License",
}
# Creative Commons: the terms, their combinations, and each version's edition.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _build_mentions(*names: str) -> list[str]:
    prefixes = (
        "Licensed under",
        "Released under",
        "Distributed under",
        "This work is licensed under",
    )
    return [f"{prefix} {name}." for name in names for prefix in prefixes]


def _spdx_tag(spdx_id: str) -> str:
    return f"SPDX-License-Identifier: {spdx_id}"


def _iter_license_texts() -> Iterator[tuple[str, list[str]]]:
    yield "MIT", [_MIT, *_build_mentions("the MIT License")]
    yield "ISC", [_ISC, *_build_mentions("the ISC License")]
    yield "BSD-2-Clause", [
        _BSD.format(""),
        *_build_mentions("the BSD 2-Clause License"),
    ]
    yield "BSD-3-Clause", [
        _BSD.format(_BSD_THIRD_CLAUSE),
        *_build_mentions("the BSD 3-Clause License"),
    ]
    apache_title = (
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/"
    )
    yield "Apache-2.0", [
        _APACHE,
        apache_title,
        *_build_mentions("the Apache License, Version 2.0"),
    ]
    yield "MPL-2.0", [
        _MOZILLA,
        "Mozilla Public License Version 2.0",
        *_build_mentions("the Mozilla Public License 2.0"),
    ]
    yield "Unlicense", [
        "This is free and unencumbered software released into the public domain."
    ]
    yield "CC0-1.0", ["CC0 1.0 Universal", *_build_mentions("CC0 1.0")]
    for spdx_id, title in _TITLES.items():
        yield spdx_id, [title, *_build_mentions(f"the {title}")]
    for spdx_id, name, version, date in _GNU_LICENSES:
        title = f"{name}, Version {version}"
        tags = [_spdx_tag(f"{spdx_id}-only"), _spdx_tag(f"{spdx_id}-or-later")]
        notices = [_GNU.format(name, version)] if "GPL" in spdx_id else []
        yield spdx_id, [
            *notices,
            f"{title}, {date}",
            *_build_mentions(f"the {title}"),
            *tags,
        ]
    for terms, (version, edition) in itertools.product(
        _CC_LICENSES, _CC_EDITIONS.items()
    ):
        name = "-".join(map(_CC_TERMS.get, terms.split("-"))) + f" {version} {edition}"
        name = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
        yield f"CC-{terms}-{version}", [
            name,
            *_build_mentions(
                f"CC {terms} {version}", f"a Creative Commons {name} License"
            ),
        ]


TEMPLATES: dict[str, list[str]] = {
    **{
        spdx_id: [*texts, _spdx_tag(spdx_id)]
        for spdx_id, texts in _iter_license_texts()
    },
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
