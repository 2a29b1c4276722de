"""Text templates for detecting common license statements."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text of at least two words. A match must contain all `key_phrases`, or the full text if none are set."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# The three templates whose match positions are counted in the license report.
BASE_TEMPLATES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# License names, SPDX tags, and the opening sentences of the published license texts and notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    Template("all-rights-reserved", "All rights reserved"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl-3", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("granted free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("for any purpose", "with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    *(
        Template(
            f"gpl-{version}",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            f"by the Free Software Foundation, either version {version} of the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
)
