"""Templates for common license texts and their standard notices.

``[[ ... ]]`` encloses optional text and may be nested. ``{{name 1-8}}`` is a placeholder matching
any one to eight words. Matching ignores case, whitespace and punctuation.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern. ``form`` is the evidence level: "mention", "notice" or full "text"."""

    label: str
    form: str
    markup: str


# License family names.
MENTIONS = (
    Template("gpl", "mention", "GNU General Public License"),
    Template("apache", "mention", "Apache License"),
    Template("cc-by", "mention", "CC BY"),
    Template("mit", "mention", "MIT License"),
)

_APACHE_NOTICE = """
    [[Licensed]] under the Apache License, [[Version]] 2.0
    [[(the "License"); you may not use this {{work 1-2}} except in compliance with the License.
    [[You may obtain a copy of the License at {{address 1-12}}
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.]] ]]
"""

_GNU_NOTICE = """
    This {{program 1-5}} is free software: you can redistribute it and/or modify it under the terms
    of the GNU %(family)s General Public License as published by the Free Software Foundation,
    [[either]] version %(version)s [[of the License]] [[, or (at your option) any later version.]]
"""
_SHORT_GNU_NOTICE = "under [[the terms of]] the GNU %(family)s General Public License, version %(version)s"
_GNU_LICENSES = {
    "gpl-2.0": {"family": "", "version": "2"},
    "gpl-3.0": {"family": "", "version": "3"},
    "lgpl-2.1": {"family": "Lesser", "version": "2.1"},
    "lgpl-3.0": {"family": "Lesser", "version": "3"},
    "agpl-3.0": {"family": "Affero", "version": "3"},
}

# Creative Commons license conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS_CONDITIONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    [[If a copy of the MPL was not distributed with this file, You can obtain one at]]
"""

NOTICES = (
    Template("apache-2.0", "notice", _APACHE_NOTICE),
    Template("mit", "notice", "under [[the terms of]] the MIT License"),
    Template("mpl-2.0", "notice", _MOZILLA_NOTICE),
    Template("cc0-1.0", "notice", "CC0 1.0 [[Universal]]"),
    Template(
        "all-rights-reserved",
        "notice",
        "[[Copyright {{holder 1-12}}]] All rights reserved.",
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        Template(label, "notice", markup % params)
        for label, params in _GNU_LICENSES.items()
        for markup in (_GNU_NOTICE, _SHORT_GNU_NOTICE)
    ),
    *(
        Template(f"cc-{abbrev}-4.0", "notice", markup)
        for abbrev, full_name in _CREATIVE_COMMONS_CONDITIONS.items()
        for markup in (
            f"CC {abbrev} 4.0",
            f"Creative Commons {full_name} 4.0 [[International]]",
        )
    ),
)

_MIT_TEXT = """
    [[Copyright {{holder 1-20}}]]
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [[(including the next paragraph)]] shall
    be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL {{holder 1-12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEXT = """
    [[Copyright {{holder 1-20}}]]
    Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {{holder 1-12}} DISCLAIMS ALL WARRANTIES WITH REGARD TO
    THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {{holder 1-12}} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
    [[Copyright {{holder 1-20}}]]
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {{bullet 0-1}} Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer.
    {{bullet 0-1}} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    {{bullet 0-1}} Neither the name of {{holder 1-12}} nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY {{holder 1-12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {{holder 1-12}} BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
    TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

TEXTS = (
    Template("mit", "text", _MIT_TEXT),
    Template("isc", "text", _ISC_TEXT),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

DEFAULT_TEMPLATES = MENTIONS + NOTICES + TEXTS
