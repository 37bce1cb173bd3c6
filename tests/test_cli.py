"""Tests for the command-line interface."""

from zonewatt.cli import main, get_builtin_queries


def test_list_command_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_builtin_queries())
    assert all(len(line.split()) > 3 for line in lines)
