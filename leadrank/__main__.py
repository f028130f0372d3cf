from leadrank.cli import main

main()
