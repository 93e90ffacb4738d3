"""Wording of licence texts and notices, marked up for matching.

``[ ... ]`` encloses words that may be missing. ``{n}`` stands for up to n words
of any wording, such as a holder's name. Punctuation and case don't count. A
template begins with at least two words of mandatory wording. MIT, ISC, BSD and
Unlicense texts are matched to their end, so added terms are not accepted; the
long Apache, GPL and MPL texts are known by their notices only.
"""

TEMPLATES = {
    "mit": ["""
        Permission is hereby granted, free of charge, to any person obtaining a copy of {6} software and
        associated documentation files [(the "Software")], to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [(including the next paragraph)]
        shall be included in all copies or substantial portions of the Software. {3} Software is provided "as is",
        without warranty of any kind, express or implied, including but not limited to the warranties of
        merchantability, fitness for a particular purpose and noninfringement. In no event shall {20} be liable for any
        claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or
        in connection with the Software or the use or other dealings in the Software""",
        "licensed under the [terms of the] MIT License", "released under the [terms of the] MIT License"],
    "isc": ["""
        Permission to use, copy, modify, [and/or] [and] [or] distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        The software is provided "as is" and {20} disclaims all warranties with regard to this software including all
        implied warranties of merchantability and fitness. In no event shall {20} be liable for any special, direct,
        indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits,
        whether in an action of contract, negligence or other tortious action, arising out of or in connection with the
        use or performance of this software"""],
    "bsd": ["""
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: {1} Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. {1} Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution. {1} [Neither the name of {20} nor the names of {3} contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.] This software is provided by {20} "as is" and any express or implied warranties, including, but not
        limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no
        event shall {20} be liable for any direct, indirect, incidental, special, exemplary, or consequential damages
        (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or
        business interruption) however caused and on any theory of liability, whether in contract, strict liability, or
        tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of
        the possibility of such damage"""],
    "apache": ["""
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use {4} except in compliance
        with the License""",
        "licensed under the Apache License [Version 2.0]"],
    "gpl": ["""
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        [Lesser] [Affero] General Public License as published by the Free Software Foundation""",
        "licensed under the GNU [Lesser] [Affero] General Public License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License",
            "under the Mozilla Public License"],
    "unlicense": ["""
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the
        author or authors of this software dedicate any and all copyright interest in the software to the public domain.
        We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors.
        We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
        this software under copyright law. The software is provided "as is", without warranty of any kind, express or
        implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
        noninfringement. In no event shall the authors be liable for any claim, damages or other liability, whether in an
        action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or
        other dealings in the software"""],
    "cc-by": ["licensed under [a] CC BY {1} 0", "licensed under a Creative Commons Attribution [4.0] [International] License"],
    "cc-by-sa": ["licensed under [a] CC BY SA", "licensed under a Creative Commons Attribution ShareAlike"],
    "cc-by-nc": ["licensed under [a] CC BY NC", "licensed under a Creative Commons Attribution NonCommercial"],
}
