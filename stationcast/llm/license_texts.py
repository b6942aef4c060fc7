"""Default known licences: their standard texts and the one-line notices that reference them."""

from itertools import product

KNOWN_LICENSE_SCHEMA = "license string, terms string, text string"
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Standard licence texts, excluding the title and copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Licences too long to inline, identified by the prefix, byte length and MD5 digest of their normalized text
# (from the title to the end of the terms).
DIGEST_SCHEMA = (
    "license string, terms string, beginning string, size int, digest string"
)
LONG_LICENSE_DIGESTS = (
    (
        "Apache-2.0",
        "permissive",
        "apachelice",
        7428,
        "b7cf1d33a10821739d30e2d1d8b77436",
    ),
    (
        "CC0-1.0",
        "public-domain",
        "creativeco",
        5601,
        "628cb3a939740cb887441ad739b56a03",
    ),
    ("GPL-2.0", "copyleft", "gnugeneral", 11957, "85b312ffe23dabc8ffabd2551840960a"),
    ("GPL-3.0", "copyleft", "gnugeneral", 25685, "1d6b5e54cd82bcf1292b1aaeeaf7370c"),
    ("LGPL-2.1", "copyleft", "gnulesserg", 19266, "ce05421b51e434d9d8f2f1847de22080"),
    ("LGPL-3.0", "copyleft", "gnulesserg", 5854, "a8b77873d9bc4f9075d4bc82099c1ccf"),
    ("MPL-2.0", "copyleft", "mozillapub", 11895, "74620c903d9bb30976633bcbda484732"),
)

# SPDX identifier, terms, and licence name aliases.
_LICENSE_NAMES = (
    ("MIT", "permissive", ("MIT License", "MIT License (MIT)")),
    ("ISC", "permissive", ("ISC License",)),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause License", "Simplified BSD License")),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause License", "New BSD License")),
    (
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    ),
    (
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    ),
    ("CC0-1.0", "public-domain", ("CC0", "CC0 1.0 Universal")),
    (
        "CC-BY-4.0",
        "permissive",
        ("Creative Commons Attribution 4.0 International License",),
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    ),
    (
        "CC-BY-NC-4.0",
        "restricted",
        ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        ("Creative Commons Attribution-NoDerivatives 4.0 International License",),
    ),
)
_GNU_NAMES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_LICENSE_BODIES = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_2_CLAUSE,
    "BSD-3-Clause": BSD_3_CLAUSE,
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MPL_HEADER,
}
_NOTICE_SUBJECTS = (
    "",
    *(
        f"This {work} is"
        for work in ("work", "file", "code", "project", "software", "content")
    ),
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "licensed under the terms of",
)
_ALL_RIGHTS_RESERVED = "All rights reserved."


def known_licenses() -> list[tuple[str, str, str]]:
    """Return ``KNOWN_LICENSE_SCHEMA`` rows for each licence text (with and without title) and common notice variants."""
    gnu_licenses = [
        (spdx_id, "copyleft", (f"{name}, version {v}", f"{name} v{v}"))
        for spdx_id, name, v in _GNU_NAMES
    ]
    rows = [("LicenseRef-All-Rights-Reserved", "proprietary", _ALL_RIGHTS_RESERVED)]
    for spdx_id, terms, names in (*_LICENSE_NAMES, *gnu_licenses):
        aliases = [
            spdx_id,
            f"the {spdx_id}",
            *(f"{article} {name}" for article in ("", "a", "the") for name in names),
        ]
        texts = [
            " ".join(parts)
            for parts in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, aliases)
        ]
        texts.append(f"SPDX-License-Identifier: {spdx_id}")
        if spdx_id in _LICENSE_BODIES:
            titles = ("", *names, *(f"The {name}" for name in names))
            texts += [
                "\n".join(parts)
                for parts in product(
                    titles, ("", _ALL_RIGHTS_RESERVED), [_LICENSE_BODIES[spdx_id]]
                )
            ]
        rows += [(spdx_id, terms, text) for text in texts]
    for (spdx_id, name, version), work in product(
        _GNU_NAMES, ("program", "library", "file")
    ):
        rows.append(
            (
                f"{spdx_id}-or-later",
                "copyleft",
                GNU_GRANT.format(work=work, name=name, version=version),
            )
        )
    return rows
