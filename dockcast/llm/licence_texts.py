"""Licence reference data by SPDX identifier: full texts of short licences, digests of long ones, and notices."""

from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software"""
_MIT_WARRANTY = """.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_WARRANTY = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# The full text of each short licence, or the standard file header of a long one.
LICENCE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_WARRANTY,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_WARRANTY,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_WARRANTY,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_WARRANTY,
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_WARRANTY,
    "MIT-0": _MIT_GRANT + _MIT_WARRANTY,
    "MPL-2.0": _MPL_HEADER,
}

# Canonical digests of the official texts of long licences. Many copies omit the appendix on how to apply the licence,
# so two extra entries cover the text truncated just after and just before the line "END OF TERMS AND CONDITIONS".
LICENCE_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    ("Apache-2.0", "0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "2f9621b7527f9e99ae4f24b18df44ba6aa15f6b0b7b7175d6c390b288f35f929"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-1.0", "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-2.0", "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("GPL-3.0", "3e53a83c74ab393a8f728c2c198e6894787a308a4bff00e3fb9ab649f4e61b79"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.0", "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-2.1", "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "05473efb1d4b0d464200a7cc735a72d8cee99d3e146f1152d2b9007e1343b8cf"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)

# GNU licence names and versions, and the conditions that make up the Creative Commons licences.
_GNU = {
    "AGPL": ("Affero General Public License", ["3.0"]),
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
}
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENCES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

# Aliases for each licence, as used in titles and notices.
LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MIT-0": ["MIT No Attribution"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    **{
        f"{acronym}-{version}": [
            f"GNU {name} {prefix} {number}"
            for name, prefix, number in product(
                (acronym, full_name),
                ("version", "v"),
                (version, version.removesuffix(".0")),
            )
        ]
        for acronym, (full_name, versions) in _GNU.items()
        for version in versions
    },
    **{
        f"CC-{code}-4.0": [
            f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, code.split('-')))} 4.0 International License"
        ]
        for code in _CC_LICENCES
    },
}

# Notices follow the template "<subject> <verb> under <article> <licence name or identifier>".
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed", "released", "distributed")
_ARTICLES = ("", "the", "the terms of the")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def known_licence_texts() -> list[tuple[str, str]]:
    """Return a ``(licence, text)`` pair for every known licence text and notice variant."""
    variants = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for licence, names in LICENCE_NAMES.items():
        # Only Creative Commons notices use "a". With whitespace stripped, "a GPL" would collide with "AGPL".
        articles = (*_ARTICLES, "a") if licence.startswith("CC") else _ARTICLES
        notices = product(_SUBJECTS, _VERBS, ["under"], articles, [licence, *names])
        variants += [
            (licence, " ".join(words))
            for words in [*notices, ("SPDX-License-Identifier:", licence)]
        ]
    # Until 2007 the ISC licence said "and distribute".
    for licence, text in [
        *LICENCE_TEXTS.items(),
        ("ISC", LICENCE_TEXTS["ISC"].replace("and/or", "and")),
    ]:
        titles = [
            "",
            *LICENCE_NAMES[licence],
            *(f"The {name}" for name in LICENCE_NAMES[licence]),
        ]
        variants += [
            (licence, "\n".join(parts))
            for parts in product(titles, ("", "All rights reserved."), [text])
        ]
    return variants
