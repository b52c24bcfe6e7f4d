"""Wording of common licences: their full standard texts, and the notices by which files refer to them.

The full texts are files in ``license_texts``, named by licence and without copyright lines. Two licences are
known by less: the AGPL by its notices and the section that sets it apart from the GPL, and the
Creative Commons licences with conditions by their notices.
"""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """Some wording of a licence. Each of ``names`` must occur as it is; other words may differ."""

    license: str
    text: str
    names: tuple[str, ...] = ()


#: What notices call each licence. Longer names win, so a name without a version stands for any.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License", "AGPL version 3", "AGPL 3.0", "AGPL v3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "BSL-1.0": ("Boost Software License",),
    "CC0-1.0": ("CC0 1.0", "CC0 License", "Creative Commons Zero"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2"),
    "GFDL": ("GNU Free Documentation License",),
    "GPL": ("GNU General Public License",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GPL version 2", "GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GPL version 3", "GPL v3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "LGPL version 3", "LGPL v3"),
    "MIT": ("MIT License", "MIT licence"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "Zlib": ("zlib License",),
}

_NOTICES = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "under the terms of the {}")

_CC_CONDITIONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                  "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

_GNU_NOTICE = ("you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, "
               "either {}, or (at your option) any later version.")

_AGPL_SECTION = (
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all "
    "users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to "
    "receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software.")


def license_templates() -> list[Template]:
    """All wordings: full texts, GNU file notices, and short notices for every name."""
    names = {k: list(v) for k, v in LICENSE_NAMES.items()}
    for short, long in _CC_CONDITIONS.items():
        names[f"CC-{short}-4.0"] = [f"CC {short} 4.0", f"Creative Commons {long} 4.0"]
    # The AGPL repeats nearly all of the GPL, but not its title.
    titles = {"GPL-3.0": ("GNU General Public License Version 3",)}
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("panelforge.llm").joinpath("license_texts").iterdir())
    versions = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
    gnu = [(name, f"GNU {kind} Public License", f"version {version} of the License") for name, kind, version in versions]
    return [
        *(Template(name, text, titles.get(name, ())) for name, text in texts),
        Template("AGPL-3.0", _AGPL_SECTION),
        Template("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
        *(Template(name, _GNU_NOTICE.format(title, version), (title, version)) for name, title, version in gnu),
        *(Template(name, notice.format(called), (called,)) for name, all_names in names.items() for called in all_names for notice in _NOTICES),
    ]
