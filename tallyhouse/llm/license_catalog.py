"""Catalog of license names and notices used by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. Matching ignores case and punctuation.

    Without ``key_phrases``, the whole text must match as an exact phrase. With them, each key
    phrase must match exactly, while the surrounding words are fuzzy-matched.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The license report counts every occurrence of these phrases.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Additional names and identifiers for common licenses.
NAMES = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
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
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
)

# The opening sentences of standard license texts and notices.
NOTICES = (
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("in source and binary forms", "are permitted"),
    ),
    *(
        Template(
            f"gpl-{version}",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            f"License as published by the Free Software Foundation, either version {version} of "
            "the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

CATALOG = BASE_PHRASES + NAMES + NOTICES
