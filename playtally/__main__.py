from playtally.cli import main

main()
