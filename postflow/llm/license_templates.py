"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license ``label``, its reference text and the minimum similarity score for a match."""

    label: str
    text: str
    min_score: float = 0.75


# The shortest phrases that identify a license. These require an exact match.
BASE_PHRASES = (
    Template("mit", "under the MIT license", 1.0),
    Template("apache-2", "Apache License, Version 2", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
)

# The names of public licenses and the opening words of their standard notices.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation",
    ),
    Template("gpl-2", "GNU General Public License, version 2", 1.0),
    Template("gpl-3", "GNU General Public License, version 3", 1.0),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
    Template("agpl", "GNU Affero General Public License", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved", 1.0),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
