"""Built-in license catalog entries: full license texts and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

# Verbatim copies of the long licenses, each in a file named after its license ID.
_LICENSE_FILES_DIR = "license_files"
# The appendix after this marker only explains how to apply the license and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Standard texts of the short permissive licenses and the Apache file header.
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
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_HEADER_END = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each license family's SPDX ID prefix to its full name and versions.
_VERSIONED_LICENSES = {
    "Apache": ("Apache License", ("1.1", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "CC0": ("Creative Commons Zero", ("1.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def built_in_texts() -> Iterator[tuple[str, str]]:
    """Yield a (license_id, text) pair for each built-in license text variant and notice."""
    yield RIGHTS_RESERVED, "All rights reserved."
    for license_id, text in FULL_TEXTS.items():
        titles = (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        )
        yield from ((license_id, f"{title}\n{text}") for title in titles)
    yield "Apache-2.0", _APACHE_HEADER + _APACHE_HEADER_END
    yield from _read_license_files()
    for license_id, names in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in (license_id, f"{license_id} License", *names):
            yield license_id, f"Licensed under {name}."


def _read_license_files() -> Iterator[tuple[str, str]]:
    for file in sorted(
        (files(__package__) / _LICENSE_FILES_DIR).iterdir(), key=lambda file: file.name
    ):
        license_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield license_id, text
        terms, end_marker, appendix = text.partition(_END_OF_TERMS)
        if appendix.strip():
            yield license_id, terms + end_marker


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for license_id in (
        "MIT",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Unlicense",
        "Zlib",
    ):
        yield license_id, []
    for family, (name, versions) in _VERSIONED_LICENSES.items():
        for version in versions:
            numbers = sorted({version, version.removesuffix(".0")})
            prefixes = (f"{name}, version ", f"{name} v", f"{name} ", f"{family}v")
            yield f"{family}-{version}", [
                prefix + num for prefix in prefixes for num in numbers
            ]
    for terms in _CC_LICENSES:
        name = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in terms.split("-")
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{terms}-{version}", [f"{name} {version} {scope} License"]
