"""Wording of common licences and licence notices, with the markup that ``licenses`` compiles.

``[...]`` is optional wording, ``{a|b}`` one of several wordings, ``{*8}`` up to eight words
of any kind, such as a name; these may be nested. Case and punctuation do not matter.
"""

_UNDER = "{licensed|released|distributed|available|published} under [the terms of] [{the|a}] "

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of {this software|the software|{*12}} and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{NONINFRINGEMENT|NON-INFRINGEMENT}. IN NO EVENT SHALL {*20} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, {and/or|and} distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND {*12} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {*12} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """

_BSD_NAMES = """[3.] Neither the name of {*16} nor the names of {*8} contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY {*16} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL {*16} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will {*12} be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: [1.] The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. [2.] Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. [3.] This notice may not be removed or altered from any source distribution."""

APACHE = _UNDER + """Apache License, Version 2.0 [(the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at {*12} Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under the
License]"""


def _gnu(name: str, version: str) -> list[str]:
    """The short notice and the usual notice of a source file."""
    return [f"{_UNDER} GNU {name} General Public License [{{version|v}}] {version} [or [any] later [version]]",
            f"""free software you can redistribute it and/or modify it under the terms of the GNU {name} General
            Public License as published by the Free Software Foundation; either version {version} of the License, or
            (at your option) any later version"""]


def _creative_commons(parts: str, version: str) -> list[str]:
    """Notices that name the licence by its short or by its full name."""
    full = " ".join({"by": "Attribution", "nc": "{NonCommercial|Non-Commercial}", "nd": "{NoDerivatives|NoDerivs}",
                     "sa": "{ShareAlike|Share-Alike}"}[part] for part in parts.split("-"))
    return [f"{_UNDER} {{CC|Creative Commons}} {{{parts}|{full}}} {version} [{{International|Unported|Generic}}] [License]"]


TEMPLATES: dict[str, list[str]] = {
    "mit": [MIT, f"{_UNDER} MIT License"],
    "isc": [ISC, f"{_UNDER} ISC License"],
    "bsd-2-clause": [_BSD_TERMS + _BSD_WARRANTY],
    "bsd-3-clause": [_BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY],
    "zlib": [ZLIB],
    "apache-2.0": [APACHE],
    "gpl-2.0": _gnu("", "2[.0]"),
    "gpl-3.0": _gnu("", "3[.0]"),
    "lgpl-2.1": _gnu("Lesser", "2.1"),
    "lgpl-3.0": _gnu("Lesser", "3[.0]"),
    "agpl-3.0": _gnu("Affero", "3[.0]"),
    **{f"cc-{parts}-{version}": _creative_commons(parts, version)
       for parts in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("2.0", "2.5", "3.0", "4.0")},
}
