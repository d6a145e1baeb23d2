"""Public licence wordings with template markup, for ``starlayer.llm.licenses``.

``<<optional>>`` to ``<</optional>>`` may be left out; ``<<any N>>`` stands for
up to N words of the licensor's own, such as a name or a list mark.  All other
words are mandatory.  Letter case, punctuation and line breaks don't matter.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<<any 1>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<any 1>> Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_ENDORSEMENT = """
<<any 1>> Neither the name of <<any 20>> nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<any 20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# (label, wording): full licence texts first, then the short notices that name a licence.
TEMPLATES = [
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice <<optional>>(including the next paragraph)
<</optional>> shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""),
    ("isc", """
Permission to use, copy, modify, <<optional>>and/or<</optional>> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<any 20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 20>> BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache", """
Licensed under the Apache License, Version 2.0 <<optional>>(the "License"); you may not use this file
except in compliance with the License<</optional>>"""),
    ("gpl", """
This program is free software<<any 2>> you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version <<any 2>> of
the License, or (at your option) any later version"""),
    ("gpl", "licensed under the <<optional>>GNU<</optional>> General Public License"),
    ("mit", "released under the <<optional>>terms of the<</optional>> MIT License"),
    ("mit", "licensed under the <<optional>>terms of the<</optional>> MIT License"),
    ("cc-by-nc", "licensed under <<any 2>> CC BY-NC <<any 2>>"),
    ("cc-by-nc", "licensed under <<any 2>> Creative Commons Attribution-NonCommercial <<any 2>>"),
]

# Names that point to a licence by themselves.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]
