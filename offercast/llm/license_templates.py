"""Text templates for common licences and licence notices.

Long licences are stored in `license_texts`, verbatim as published by their stewards.
"""

from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a `license`. `terms` is its usage category, such as permissive."""

    license: str
    terms: str
    text: str


_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
# Full names of the elements in a Creative Commons identifier.
_CC_PARTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_cc_family(code: str, terms: str) -> tuple:
    full_name = "a Creative Commons " + "-".join(
        _CC_PARTS[part] for part in code.split("-")
    )
    names = {f"CC {code}", full_name, full_name.replace("NoDerivatives", "NoDerivs")}
    return (
        f"CC-{code}",
        terms,
        _CC_VERSIONS,
        [f"{name} {{full}}" for name in sorted(names)],
    )


def _build_gnu_family(family: str, versions: str, *titles: str) -> tuple:
    names = [f"the GNU {title} License, version {{short}}" for title in titles]
    return family, "copyleft", versions, [*names, f"the {family}v{{short}}"]


# Each entry is (unversioned SPDX identifier, terms, versions, name patterns used in notices).
# In a pattern, {full} is a version such as 2.0, and {short} omits the trailing ".0".
_LICENSE_FAMILIES = [
    ("Apache", "permissive", "1.0 1.1 2.0", ["the Apache License, Version {full}"]),
    ("Apache", "permissive", "1.0 1.1 2.0", ["the Apache {full} License"]),
    ("Artistic", "copyleft", "1.0 2.0", ["the Artistic License {full}"]),
    ("BSD-2-Clause", "permissive", "", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", "", ["the BSD 3-Clause License"]),
    ("CC0", "public_domain", "1.0", ["CC0 {full} Universal"]),
    ("EPL", "copyleft", "1.0 2.0", ["the Eclipse Public License, version {full}"]),
    ("ISC", "permissive", "", ["the ISC License"]),
    ("MIT", "permissive", "", ["the MIT License"]),
    ("MPL", "copyleft", "1.0 1.1 2.0", ["the Mozilla Public License, version {full}"]),
    _build_cc_family("BY", "permissive"),
    _build_cc_family("BY-NC", "non_commercial"),
    _build_cc_family("BY-NC-ND", "non_commercial"),
    _build_cc_family("BY-NC-SA", "non_commercial"),
    _build_cc_family("BY-ND", "no_derivatives"),
    _build_cc_family("BY-SA", "copyleft"),
    _build_gnu_family("AGPL", "3.0", "Affero General Public"),
    _build_gnu_family("GFDL", "1.1 1.2 1.3", "Free Documentation"),
    _build_gnu_family("GPL", "1.0 2.0 3.0", "General Public"),
    _build_gnu_family(
        "LGPL", "2.0 2.1 3.0", "Lesser General Public", "Library General Public"
    ),
]

# Keep notice prefixes short so they cannot outweigh the licence name in the similarity score.
_NOTICE_PREFIXES = ["Licensed under", "Released under", "Distributed under"]
_LONG_OPENING = "This work is licensed under"
_LONG_NAME_WORDS = 5

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Full texts of short licences, and standard file headers for long ones.
FULL_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version=3),
    "ISC": _ISC,
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
}


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates for common licence notices, SPDX tags and texts, and all rights reserved."""
    files = (resources.files(__package__) / "license_texts").iterdir()
    long_texts = sorted(
        (file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files
    )
    templates = [
        LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved")
    ]
    for family, terms, versions, patterns in _LICENSE_FAMILIES:
        for version in versions.split(" "):
            spdx_id = f"{family}-{version}".rstrip("-")
            names = [
                pattern.format(full=version, short=version.removesuffix(".0"))
                for pattern in patterns
            ]
            texts = [
                f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES
            ]
            long_names = [
                name for name in names if len(name.split()) >= _LONG_NAME_WORDS
            ]
            texts += [f"{_LONG_OPENING} {name}" for name in long_names]
            texts += [f"SPDX-License-Identifier: {spdx_id}"]
            templates += [LicenseTemplate(spdx_id, terms, text) for text in texts]
            for name, text in [*FULL_TEXTS.items(), *long_texts]:
                templates += (
                    [LicenseTemplate(name, terms, text)]
                    if name.startswith(spdx_id)
                    else []
                )
    return list(dict.fromkeys(templates))
