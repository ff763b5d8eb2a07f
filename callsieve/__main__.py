from callsieve.cli import main

main()
