"""What licenses are called and how their texts read, as lower-case words with one space."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class License:
    """``phrase`` must stand in a text for ``label``; ``notice`` is the usual wording
    around it and only affects the score."""

    label: str
    phrase: str
    notice: str
    base: bool = False


@dataclass(frozen=True)
class Wording:
    """A passage that every copy of a license, or of its notice, holds. ``key`` is a phrase of
    it that copies must have word for word."""

    label: str
    text: str
    key: str


LICENSES = (
    License("gpl", "gnu general public license", "licensed under the gnu general public license", base=True),
    License("apache", "apache license", "licensed under the apache license", base=True),
    License("cc-by", "cc by", "licensed under cc by", base=True),
    License("mit", "mit license", "released under the mit license", base=True),
    License("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    License("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    License("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    License("agpl", "gnu affero general public license", "licensed under the gnu affero general public license"),
    License("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    License("bsd", "bsd license", "released under the bsd license"),
    License("isc", "isc license", "released under the isc license"),
    License("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    License("mpl-2.0", "mozilla public license version 2 0", "mozilla public license version 2 0"),
    License("mpl-2.0", "mozilla public license v 2 0", "subject to the terms of the mozilla public license v 2 0"),
    License("epl", "eclipse public license", "under the terms of the eclipse public license"),
    License("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    License("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    License("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    License("cc0", "cc0 1 0", "cc0 1 0 universal"),
    *(
        License(label, f"spdx license identifier {name}", f"spdx license identifier {name}")
        for label, name in (
            ("mit", "mit"), ("isc", "isc"), ("bsd", "bsd"), ("apache-2.0", "apache 2 0"), ("mpl-2.0", "mpl 2 0"),
            ("gpl-2.0", "gpl 2 0"), ("gpl-3.0", "gpl 3 0"), ("lgpl", "lgpl"), ("agpl", "agpl"), ("epl", "epl"), ("cc0", "cc0"),
        )
    ),
)

WORDINGS = (
    Wording(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the software",
        "permission is hereby granted free of charge",
    ),
    Wording(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice "
        "this list of conditions and the following disclaimer in the documentation and or other materials provided with "
        "the distribution",
        "redistribution and use in source and binary forms",
    ),
    Wording(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "with or without fee is hereby granted",
    ),
    Wording(
        "zlib",
        "permission is granted to anyone to use this software for any purpose including commercial applications and to "
        "alter it and redistribute it freely subject to the following restrictions",
        "alter it and redistribute it freely",
    ),
    Wording(
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
        "compile sell or distribute this software either in source code form or as a compiled binary for any purpose "
        "commercial or non commercial and by any means",
        "free and unencumbered software released into the public domain",
    ),
    *(
        Wording(
            f"gpl-{version}.0",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            f"license as published by the free software foundation either version {version} of the license or at your option "
            "any later version",
            f"either version {version} of the license",
        )
        for version in (2, 3)
    ),
    Wording(
        "apache-2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www "
        "apache org licenses license 2 0 unless required by applicable law or agreed to in writing software distributed "
        "under the license is distributed on an as is basis without warranties or conditions of any kind",
        "apache org licenses license 2 0",
    ),
)
