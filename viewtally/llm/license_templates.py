"""Text templates used to detect a document's licence."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A pattern of at least two words that assigns ``label`` to matching text.

    Without ``key_phrases``, all words must match consecutively. With them, only those phrases are
    required, and the rest tolerates small edits and shifts. Matching ignores case and punctuation.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The most common licence mentions, which are reported per occurrence.
BASE_TEMPLATES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Short names and identifiers of public licences.
_MENTIONS = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "apache.org/licenses/LICENSE-2.0"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", "Mozilla Public License, Version 2.0"),
)

# Grant clauses from public licences and their standard file headers.
_NOTICES = (
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    *(
        Template(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later "
            "version",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (*BASE_TEMPLATES, *_MENTIONS, *_NOTICES)
