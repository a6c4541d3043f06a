"""Wordings by which licences are known.  Punctuation, line breaks and case don't matter."""

# Phrases that show a licence by themselves, with the licence's label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Passages of licences and of usual notices: label, wording, and the key phrase that must stand in full.
PASSAGES = [
    # One-line notices.
    ("mit", "Released under the MIT License", "MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0", "Apache License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY-SA"),
    ("cc-by", "Licensed under CC BY 4.0", "CC BY 4.0"),

    # MIT
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy", "hereby granted, free of charge"),
    ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions", "deal in the Software without restriction"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
     "this permission notice shall be included"),

    # ISC
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies", "with or without fee is hereby granted"),

    # BSD
    ("bsd", "Redistribution and use in source and binary forms, with or without modification", "source and binary forms"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
     "redistributions of source code must retain"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
            "the documentation and/or other materials provided with the distribution", "redistributions in binary form must reproduce"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission",
     "endorse or promote products derived"),

    # zlib
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable"),
    ("zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software",
     "must be plainly marked as such"),

    # Apache 2.0
    ("apache", "you may not use this file except in compliance with the License", "use this file except in compliance"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
               "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
     "software distributed under the License is distributed"),

    # GNU licences
    ("gpl", "either version 3 of the License, or (at your option) any later version", "any later version"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
            "Foundation", "GNU General Public License as published"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
             "Software Foundation", "GNU Lesser General Public License"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free "
             "Software Foundation", "GNU Affero General Public License"),

    # Others
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "Mozilla Public License"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
              "documentation covered by this license", "person or organization obtaining a copy"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
]
