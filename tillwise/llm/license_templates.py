"""(label, template) pairs for the notices and grant clauses of common public licenses."""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


# Short phrases that identify a license regardless of context.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_WORK = _replaceable(
    "work",
    "work|software|program|library|file|project|code|document|article|text|content",
)
_LICENSE = _replaceable("license", "license|licence")
_BULLET = _replaceable("bullet", ".{0,1}")
_LICENSED_UNDER = " ".join(
    [
        _optional(f"This {_WORK} is"),
        _replaceable(
            "verb",
            "licensed|licenced|released|distributed|published|available|made available",
        ),
        "under",
        _optional("the terms of"),
        _optional(_replaceable("article", "the|a|an")),
    ]
)


def _gnu_template(variant: str, version: str) -> str:
    return " ".join(
        [
            f"under {_optional('the terms of')} the GNU {variant} General Public {_LICENSE}",
            _optional("as published by the Free Software Foundation"),
            _optional("either"),
            _replaceable("version", f"version {version}|v{version}"),
            _optional("of the License"),
            _optional(f"or {_optional('(at your option)')} any later version"),
        ]
    )


def _creative_commons_template(short_name: str, full_name: str) -> str:
    name = _replaceable("name", f"CC {short_name}|Creative Commons {full_name}")
    version = _replaceable("version", "1.0|2.0|2.5|3.0|4.0")
    return f"{_LICENSED_UNDER} {name} {version} {_optional(_replaceable('port', 'International|Unported|Generic'))}"


NOTICES = (
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    (
        "apache-2",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_optional('Version')} 2.0",
    ),
    (
        "mpl-2",
        f"terms of the Mozilla Public {_LICENSE}, {_replaceable('version', 'v.|version')} 2.0",
    ),
    ("gpl-2", _gnu_template("", "2")),
    ("gpl-3", _gnu_template("", "3")),
    ("lgpl-2.1", _gnu_template("Lesser", "2.1")),
    ("lgpl-3", _gnu_template("Lesser", "3")),
    ("agpl-3", _gnu_template("Affero", "3")),
    ("cc-by", _creative_commons_template("BY", "Attribution")),
    ("cc-by-sa", _creative_commons_template("BY-SA", "Attribution-ShareAlike")),
    ("cc-by-nd", _creative_commons_template("BY-ND", "Attribution-NoDerivatives")),
    ("cc-by-nc", _creative_commons_template("BY-NC", "Attribution-NonCommercial")),
    (
        "cc-by-nc-sa",
        _creative_commons_template("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    (
        "cc-by-nc-nd",
        _creative_commons_template(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
    ),
    (
        "all-rights-reserved",
        f"{_optional('Copyright ' + _replaceable('holder', '.{1,10}'))} All rights reserved",
    ),
)

_BSD_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_THIRD_CLAUSE = f"""
    {_BULLET} Neither the name of {_replaceable("holder", ".{1,12}")} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of {_replaceable("work", ".{1,12}")},
    to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
    Software."""
_ISC_GRANT = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

GRANTS = (
    ("mit", _MIT_GRANT),
    ("isc", _ISC_GRANT),
    ("bsd-2-clause", f"{_BSD_CLAUSES} This software is provided"),
    ("bsd-3-clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES, *GRANTS)
