"""Public license notices, as projects put them into their files.

Names follow the license and its version.  ``-short`` is a line that only names the license, ``-only`` a GNU notice
that allows no later version, ``-unversioned`` one that states no version, and ``-grant`` a GNU notice without its paragraph
on warranty.  A GNU name without a version is for notices whose version cannot be read.  ``-title`` is the head of a
license's full text.
"""

from __future__ import annotations

from collections.abc import Iterator

#: GNU licenses: their full name and version. None is for no version. All notices say "program", as some for libraries do, so that
#: this word never outweighs the name.
_GNU = {
    "gpl": ("General", None), "gpl-1.0": ("General", "1"), "gpl-2.0": ("General", "2"), "gpl-3.0": ("General", "3"),
    "lgpl": ("Lesser General", None), "lgpl-2.0": ("Library General", "2"), "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl": ("Affero General", None), "agpl-3.0": ("Affero General", "3"),
}


def _gnu() -> Iterator[tuple[str, str]]:
    for name, (kind, version) in _GNU.items():
        public = f"GNU {kind} Public License"
        number = f" {version}" if version else ""
        free = f"is free software: you can redistribute it and/or modify it under the terms of the {public}"
        by = "as published by the Free Software Foundation"
        later = f"{free} {by}, either version{number} of the License, or (at your option) any later version."
        fixed = f"{free}{number and ' version' + number} {by}."
        warranty = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                    f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {public} for more details.")
        # Many notices start with the name of the work instead of "This program".
        start, kept = ("program ", f"{name}-only") if version else ("", f"{name}-unversioned")
        yield name, f"This program {later} {warranty}"
        yield f"{name}-grant", start + later
        yield kept, f"{start}{fixed} {warranty}"
        yield f"{kept}-grant", start + fixed
        yield f"{name}-short", f"This work is licensed under the {public}" + (f", version{number}." if version else ".")


def _creative_commons() -> Iterator[tuple[str, str]]:
    parts = {"by": "Attribution", "nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
    for version in ("1.0", "2.0", "2.1", "2.5", "3.0", "4.0"):
        scope = {"3.0": " Unported", "4.0": " International"}.get(version, "")
        for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
            title = "-".join(parts[p] for p in code.split("-"))
            if version != "4.0":
                title = title.replace("NoDerivatives", "NoDerivs")
            name = f"cc-{code}-{version}"
            # The short line of this license has the plain name, which results already stored refer to.
            long, short = (f"{name}-long", name) if name == "cc-by-nc-4.0" else (name, f"{name}-short")
            yield long, f"This work is licensed under a Creative Commons {title} {version}{scope} License."
            yield short, f"Licensed under CC {code.upper()} {version}."


_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
    "includes software developed by the copyright holder.")
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0-short": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES "
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."),
    "mit-short": "Released under the MIT License.",
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software."),
    "bsd-short": "Released under the BSD License.",
    "bsd-2-clause-short": "Released under the BSD 2-Clause License.",
    "bsd-3-clause-short": "Released under the BSD 3-Clause License.",
    "bsd-2-clause": _BSD_2,
    "bsd-3-clause": f"{_BSD_2} {_BSD_ENDORSEMENT}",
    "bsd-4-clause": f"{_BSD_2} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}",
    "isc-short": "Released under the ISC License.",
    "isc": f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd": f"{_ISC}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
    "mpl-2.0-short": "Licensed under the Mozilla Public License, version 2.0.",
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0"),
    "mpl-1.1": (
        "contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software "
        "distributed under the License is distributed on an \"AS IS\" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. "
        "See the License for the specific language governing rights and limitations under the License."),
    "apache-2.0-title": "Apache License Version 2.0, January 2004",
    "gpl-1.0-title": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989 Copyright (C) 1989 Free Software Foundation",
    "gpl-2.0-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation",
    "gpl-3.0-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation",
    "lgpl-2.0-title": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1991 Free Software Foundation",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation",
    "lgpl-3.0-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation",
    "agpl-3.0-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation",
    "mpl-2.0-title": "Mozilla Public License Version 2.0 Definitions",
    "cc0-1.0-title": "Creative Commons Legal Code CC0 1.0 Universal",
    "gfdl": "copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
    **{f"gfdl-{v}": (
        f"copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {v} or any later "
        "version published by the Free Software Foundation") for v in ("1.1", "1.2", "1.3")},
    "bsl-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the "
        "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to "
        "do so"),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
        "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means."),
    "cc0-1.0-short": "Licensed under CC0 1.0.",
    "cc0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    **dict(_gnu()),
    **dict(_creative_commons()),
}
