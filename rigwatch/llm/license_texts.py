"""Texts, standard file headers and short notices of common licenses, without list numbers and names of holders."""

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_NOTICE = ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_MIT_WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_WARRANTY = (
    '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES '
    "OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
    "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
    "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
    "met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The file headers of a GNU license: for later versions too, and for one version only."""
    start = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    warranty = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )
    later = f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    only = f"{start} version {version} as published by the Free Software Foundation."
    return later, later + warranty, only, only + warranty


TEXTS: dict[str, tuple[str, ...]] = {
    "MIT": (_PERMISSION + _MIT_NOTICE, _PERMISSION + _MIT_NOTICE + _MIT_WARRANTY),
    "MIT-0": (_PERMISSION + "." + _MIT_WARRANTY,),
    "ISC": (_ISC_USE + _ISC_NOTICE, _ISC_USE + _ISC_NOTICE + _ISC_WARRANTY),
    "0BSD": (_ISC_USE + _ISC_WARRANTY,),
    "BSD-2-Clause": (_BSD,),
    "BSD-3-Clause": (_BSD + _BSD_NAMES,),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express '
        "or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
}


def _short(name: str, *versions: str) -> tuple[str, ...]:
    """Notices that name a license, and its version if there is one."""
    return tuple(f"{start} the {name}{version}." for start in ("Licensed under", "This work is licensed under", "Released under") for version in versions or ("",))


def _commons(code: str, name: str, version: str) -> tuple[str, ...]:
    region = "International" if version == "4.0" else "Unported"
    return (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {region} License.",
        f"This work is licensed under a Creative Commons {name.replace('-', ' ')} {version} {region} License.",
    )


_GNU = {"GPL": ("General Public License", "1 2 3"), "LGPL": ("Lesser General Public License", "2.1 3"), "AGPL": ("Affero General Public License", "3")}
_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Short notices, with those of neighbouring licenses and versions, so that each text finds its own.
SHORT: dict[str, tuple[str, ...]] = {
    **{
        f"{code}-{v if '.' in v else v + '.0'}": (*_short(f"GNU {name}", f", version {v}", f" v{v}"), *_short(f"GNU {code}", f" version {v}", f" v{v}"))
        for code, (name, versions) in _GNU.items()
        for v in versions.split()
    },
    "LGPL-2.0": _short("GNU Library General Public License", ", version 2"),
    **{f"GFDL-{v}": _short("GNU Free Documentation License", f", version {v}") for v in ("1.1", "1.2", "1.3")},
    **{f"Apache-{v}": _short("Apache License", f", Version {v}") for v in ("1.0", "1.1", "2.0")},
    **{f"MPL-{v}": _short("Mozilla Public License", f", version {v}", f", v. {v}") for v in ("1.0", "1.1", "2.0")},
    **{f"EPL-{v}": _short("Eclipse Public License", f", version {v}", f" v{v}") for v in ("1.0", "2.0")},
    **{f"CC-{code}-{v}": _commons(code, name, v) for code, name in _COMMONS.items() for v in ("3.0", "4.0")},
    "MIT": _short("MIT License"),
    "ISC": _short("ISC License"),
}
