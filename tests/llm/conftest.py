import pytest


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Texts made up for the tests: missing, empty, blank, tied, repeated, odd characters, and a long one."""
    return [
        None,
        "",
        " \t\n",
        "one",
        "one",
        "Two words",
        "a b c a b c a b c\n\nsame line\nsame line\n",
        "Été à la plage : mañana Straße   x\x1fy",
        "***!!! ### $$$ <|im_end|> |",
        "日本語 текст ελληνικά",
        "MIT License. Released under the MIT license, cc by and CC-BY 4.0; GNU General Public License",
        " ".join(f"w{k % 977}" for k in range(60_000)),
    ]
