"""Templates for licence detection: licence names and their standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a licence, with a similarity threshold (1 is a word-for-word match)."""

    label: str
    text: str
    min_similarity: float = 1.0


# Names of the three most common licences.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other licence names, plus the standard "All rights reserved" statement.
FURTHER_PHRASES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("proprietary", "All rights reserved"),
)

# Opening sentences of standard notices, fuzzy-matched because they are often reworded or reflowed.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        0.7,
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        0.7,
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
        0.7,
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        0.7,
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        0.7,
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        0.7,
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
        0.7,
    ),
)

TEMPLATES = BASE_PHRASES + FURTHER_PHRASES + NOTICES
