"""License texts and notices that the license scan knows, by SPDX identifier.

Long licenses are known by their titles and by the notice that their authors ask to
put into files. Words in braces tell a license from its variants: a match must have
them, one right after another.
"""

_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_ADVERTISING = " All {advertising materials mentioning features or use of this software} must display the following acknowledgement: This product includes software developed by the organization."
_ENDORSEMENT = " Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products derived from this software} without specific prior written permission."

#: Identifier, name, version and date of the GNU licenses.
_GNU = [
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
_GNU_NOTICES = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name} Public License}} as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name} Public License}} as published by the Free Software Foundation, {{version {version}}} of the License.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name} Public License version {version}}} as published by the Free Software Foundation.",
    "This work is licensed under the {{GNU {name} Public License, version {version}}}.",
    "Licensed under the {{GNU {name} Public License, version {version}}}.",
    "Licensed under the {{GNU {name} Public License v{version}}}.",
    "{{GNU {name} Public License Version {version}}}, {date}",
]

#: Short and long names of the Creative Commons licenses, also as older versions spell them.
_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"), ("BY-SA", "Attribution-Share Alike"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"), ("BY-ND", "Attribution-No Derivative Works"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC", "Attribution-Non-Commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-SA", "Attribution-NonCommercial-Share Alike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"), ("BY-NC-ND", "Attribution-NonCommercial-No Derivative Works"),
]
_COMMONS_VERSIONS = [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")]

TEMPLATES = [
    ("MIT", _MIT),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    ("MIT-0", _MIT_GRANT.removesuffix("furnished to do so") + "{furnished to do so. The Software is provided} \"as is\", without warranty of any kind"),
    ("JSON", _MIT + " {The Software shall be used for Good, not Evil}."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {provided that the above copyright notice} and this permission notice appear in all copies."),
    ("ISC", "Licensed under the {ISC License}."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is {hereby granted. The software is provided} \"as is\" and the author disclaims all warranties"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _ENDORSEMENT),
    ("BSD-4-Clause", _BSD + _ADVERTISING + _ENDORSEMENT),
    *((f"BSD-{n}-Clause", f"Licensed under the {{BSD {n}-Clause}} License.") for n in (2, 3, 4)),
    *((f"BSD-{n}-Clause", f"Licensed under the {{{n}-Clause BSD}} License.") for n in (2, 3, 4)),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License 2.0}."),
    *((license, notice.format(name=name, version=version, date=date)) for license, name, version, date in _GNU for notice in _GNU_NOTICES),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((f"MPL-{v}", f"Licensed under the {{Mozilla Public License, version {v}}}.") for v in ("1.0", "1.1", "2.0")),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may not use this file except in compliance with the License."),
    *((f"EPL-{v}", f"This program and the accompanying materials are made available under the terms of the {{Eclipse Public License {word}{v}}}") for v in ("1.0", "2.0") for word in ("", "v", "v. ")),
    *((f"CC-{short}-{v}", f"This work is licensed under a {{Creative Commons {name} {v}}} {area} License.") for short, name in _COMMONS for v, area in _COMMONS_VERSIONS),
    *((f"CC-{short}-{v}", f"Licensed under {{CC {short} {v}}}.") for short in dict(_COMMONS) for v, _ in _COMMONS_VERSIONS),
    ("CC0-1.0", "To the extent possible under law, the author {has waived all copyright} and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under {CC0 1.0} Universal."),
    ("BSL-1.0", "Distributed under the {Boost Software License, Version 1.0}."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software {released into the public domain}. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("OFL-1.1", "This Font Software is licensed under the {SIL Open Font License, Version 1.1}."),
]
